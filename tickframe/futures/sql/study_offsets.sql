SELECT unnest([-300000, -60000, -30000, -10000, -5000, -1000, 0, 5000, 10000, 30000, 60000, 300000])
       AS offset_ms
