"""Checksum and structure validation for published credential formats, to tell real secrets from false positives."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import zlib
from functools import reduce

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# The Bech32 generator coefficients (BIP 173), and the initial value and polynomial of OpenPGP's CRC-24 (RFC 4880).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def _decode_digits(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Return whether ``prefix_body`` ends with six Base62 digits encoding the CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_digits(body[-6:], BASE62)


def is_base58check(key: str) -> bool:
    """Return whether a decoded Base58 key ends with the first four bytes of its payload's double SHA-256."""
    value = _decode_digits(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def is_bech32(key: str) -> bool:
    """Return whether a key of the form ``<prefix>1<data>`` ends with a valid Bech32 checksum."""
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ):
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def crc24(data: bytes) -> int:
    """Compute the CRC-24 checksum used by OpenPGP's ASCII armour."""
    crc = _CRC24_START
    for byte in data:
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ (_CRC24_POLYNOMIAL if crc & 0x800000 else 0)
    return crc


def is_armoured_key(block: str) -> bool:
    """Return whether a BEGIN/END block's Base64 body decodes to at least 32 bytes and matches its CRC-24, if any."""
    lines = [
        line.strip()
        for line in re.split(r"\n|\\n", block.split("-----")[2])
        if line.strip() and ":" not in line
    ]
    checksum = (
        lines.pop()[1:]
        if lines and re.fullmatch(r"=[A-Za-z0-9+/]{4}", lines[-1])
        else None
    )
    try:
        data = base64.b64decode("".join(lines), validate=True)
    except ValueError:
        return False
    return len(data) >= 32 and (
        checksum is None or base64.b64decode(checksum) == crc24(data).to_bytes(3, "big")
    )


def is_web_token(token: str) -> bool:
    """Return whether the token's first dot-separated segment decodes to a JWT header with an ``alg`` field."""
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False
