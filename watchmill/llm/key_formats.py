"""Structural validation of decoded private keys and signed tokens.

Every length field must be consistent with its enclosing structure, which rejects random bytes, hashes and corrupt keys.
Public keys and certificates are also well-formed, but have different field layouts.
"""

import json

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Password-based encryption OIDs start with 1.2.840.113549.1.5 or 1.2.840.113549.1.12.
_ENCRYPTION_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP (RFC 9580): the secret-key packet tag and the key versions in use.
_PGP_SECRET_KEY, _PGP_VERSIONS = 5, (4, 5, 6)
# Valid signature sizes in bytes for each JWT "alg" header value (RFC 7518, RFC 8037).
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | dict.fromkeys(
    ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025, 64)
)


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` on reads past the end of the buffer."""

    def __init__(self, data: bytes):
        self._data, self._place = data, 0

    @property
    def left(self) -> int:
        return len(self._data) - self._place

    def take(self, size: int) -> bytes:
        if size > self.left:
            raise ValueError("A length reaches beyond its container.")
        self._place += size
        return self._data[self._place - size : self._place]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def string(self) -> bytes:
        return self.take(self.number(4))


def _parse_der_items(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse all of ``data`` as consecutive DER values and return their tags and contents."""
    reader, tags, contents = _ByteReader(data), [], []
    while reader.left:
        tags.append(reader.number(1))
        size = reader.number(1)
        contents.append(
            reader.take(size if size < 0x80 else reader.number(size - 0x80))
        )
    return tags, contents


def _is_der_key(data: bytes) -> bool:
    """Check for an RSA (RFC 8017), DSA, elliptic-curve (RFC 5915), or plain or encrypted PKCS #8 (RFC 5958) key."""
    outer_tags, bodies = _parse_der_items(data)
    if outer_tags != [_SEQUENCE]:
        return False
    tags, fields = _parse_der_items(bodies[0])
    if tags == [_SEQUENCE, _OCTET_STRING]:
        scheme_tags, scheme = _parse_der_items(fields[0])
        return scheme_tags[:1] == [_OBJECT_ID] and scheme[0].startswith(
            _ENCRYPTION_OID_PREFIXES
        )
    if tags[:1] != [_INTEGER] or fields[0] not in (b"\0", b"\1"):
        return False
    if tags == [_INTEGER] * 9:
        modulus, _, _, first_prime, second_prime = map(int.from_bytes, fields[1:6])
        return modulus == first_prime * second_prime > 1
    if tags == [_INTEGER] * 6:
        prime, order = map(int.from_bytes, fields[1:3])
        return order > 1 and prime % order == 1
    if tags[1:3] == [_SEQUENCE, _OCTET_STRING]:
        return (
            _parse_der_items(fields[1])[0][:1] == [_OBJECT_ID]
            and len(_parse_der_items(fields[2])[0]) == 1
        )
    return (
        tags[1:2] == [_OCTET_STRING]
        and fields[0] == b"\1"
        and 20 <= len(fields[1]) <= 72
    )


def _is_openssh_key(data: bytes) -> bool:
    reader = _ByteReader(data.removeprefix(_OPENSSH_MAGIC))
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    key_types = [_ByteReader(reader.string()).string() for _ in range(reader.number(4))]
    private = _ByteReader(reader.string())
    # The private section starts with two equal check integers, which can only be verified if it is unencrypted.
    return bool(key_types) and (
        cipher != b"none" or (private.take(4) == private.take(4) and not reader.left)
    )


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("Not the header of a packet.")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    size = reader.number(1)
    if size >= 192:
        size = (
            reader.number(4)
            if size == 255
            else (size - 192 << 8) + reader.number(1) + 192
        )
    return header & 0x3F, reader.take(size)


def _is_pgp_key(data: bytes) -> bool:
    reader, packets = _ByteReader(data), []
    while reader.left:
        packets.append(_read_pgp_packet(reader))
    (tag, body), *other_packets = packets
    return (
        tag == _PGP_SECRET_KEY
        and len(body) > 32
        and body[0] in _PGP_VERSIONS
        and bool(other_packets)
    )


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is one complete private key in DER, OpenSSH or OpenPGP format."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(data)
        return (
            _is_der_key(data)
            if data.startswith(bytes([_SEQUENCE]))
            else _is_pgp_key(data)
        )
    except ValueError:
        return False


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether a JWT header declares a known signing algorithm and the signature length matches it."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_SIZES.get(
        str(fields.get("alg")), ()
    )
