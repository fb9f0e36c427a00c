-- uses: session_panels
SELECT file_date, trade_date, session, ts, symbol, is_leader, p_0 AS wmid FROM session_panels
