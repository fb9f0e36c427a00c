"""Checksum and range validators for identifiers, written with or without separators."""

from __future__ import annotations

import re
from itertools import cycle

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in re.sub("[^0-9]", "", value)]


def luhn(value: str, shortest: int, longest: int) -> bool:
    """Return whether `value` has `shortest` to `longest` digits and a valid Luhn checksum."""
    digits = extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (
        shortest <= len(digits) <= longest
        and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    )


def iban(value: str) -> bool:
    """Validate the length and ISO 7064 mod 97-10 checksum of an IBAN."""
    compact = value.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def routing_number(value: str) -> bool:
    """The weighted check of a United States bank routing number."""
    total = sum(
        digit * weight for digit, weight in zip(extract_digits(value), cycle((3, 7, 1)))
    )
    return total > 0 and total % 10 == 0


def nhs_number(value: str) -> bool:
    """Validate the mod-11 checksum of a UK NHS number."""
    total = sum(
        digit * weight for digit, weight in zip(extract_digits(value), range(10, 0, -1))
    )
    return total > 0 and total % 11 == 0


def dni(value: str) -> bool:
    """Validate the mod-23 check letter of a Spanish national ID (DNI)."""
    return _DNI_LETTERS[int(value[:8]) % 23] == value[-1]


def social_security_number(value: str) -> bool:
    """Validate a US SSN by rejecting ranges that are never issued. SSNs have no check digit."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
