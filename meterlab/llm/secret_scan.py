"""Detect credentials in text using pattern matching and structural validation.

Three kinds are detected by regex alone: an assignment to a name such as ``password``, a cloud access key,
and a long hex string. Other long base64 or hex strings are mostly harmless (checksums, images, certificates),
so these candidates are decoded and reported only if they parse as a private key with consistent nested
lengths, as a signed token with a valid header, or as text that itself contains a secret.

The scan is a single pass with no shuffle. A vectorized regex prefilter selects the few texts in each batch
that contain a candidate.
"""

from __future__ import annotations

import base64
import bisect
import contextlib
import itertools
import json
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    make_valid_utf8,
    sha2,
    transform,
)

from meterlab.llm.texts import add_batch_columns
from meterlab.runtime import spread

SECRETS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"

# Kinds that need no structural validation: kind -> (pattern, minimum length of its capture group).
REGEX_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Minimum length of a base64 or hex run to decode. The smallest key is 39 bytes, or 52 base64 characters.
MIN_ENCODED_CHARS = 40
# A base64url-encoded JSON object starts with "ey" or "ew".
JWT_HEADER_PATTERN = r"e[wy][\w-]{10,}"
# Required member of every JSON Web Key (JWK).
JWK_TYPE_MARKER = '"kty"'
CANDIDATE_PATTERN = "|".join(
    [
        *(p for p, _ in REGEX_RULES.values()),
        f"[A-Za-z0-9+/]{{{MIN_ENCODED_CHARS}}}",
        rf"{JWT_HEADER_PATTERN}\.",
        JWK_TYPE_MARKER,
    ]
)

# Valid JWT signature sizes in bytes by algorithm (RFC 7518 and 8037). RSA signatures are as long as their key.
SIGNATURE_BYTES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}S{bits}": range(128, 2049)
        for padding in "RP"
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}
# DER element tags (X.690) and the OID prefix shared by all PKCS standards, 1.2.840.113549.1.
INTEGER = 0x02
OCTETS = 0x04
IDENTIFIER = 0x06
SEQUENCE = 0x30
PKCS_OID_PREFIX = bytes.fromhex("2a864886f70d01")
OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP packet types (RFC 9580): secret keys and subkeys, then the signature, trust, user ID, public
# subkey and user attribute packets that are exported with them.
PGP_SECRET_PACKETS = (5, 7)
PGP_OTHER_PACKETS = (2, 12, 13, 14, 17)
# (Public, secret) field layouts of an OpenPGP key by algorithm: RSA, Elgamal, DSA, ECDH, ECDSA, EdDSA, X25519,
# X448, Ed25519 and Ed448. Each field has either a length prefix, in bits or bytes, or a fixed size in bytes.
PGP_FIELDS = {
    1: (["bits"] * 2, ["bits"] * 4),
    16: (["bits"] * 3, ["bits"]),
    17: (["bits"] * 4, ["bits"]),
    18: (["bytes", "bits", "bytes"], ["bits"]),
    19: (["bytes", "bits"], ["bits"]),
    22: (["bytes", "bits"], ["bits"]),
    25: ([32], [32]),
    26: ([56], [56]),
    27: ([32], [32]),
    28: ([57], [57]),
}


class Secret(NamedTuple):
    """A detected secret, located by a half-open range of code point offsets."""

    start: int
    end: int
    kind: str


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a checksum for the regex-only kinds, and all spans as a string."""
    docs = spread(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in REGEX_RULES
        ),
        sha2(format_spans(filter_by_kind(*REGEX_RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``end`` (in code points) and ``kind`` of each secret in ``text``.

    The regex-only kinds are ``assign`` (name and value), ``access`` and ``hex``. The validated kinds are ``rsa_key``,
    ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``pkcs12_bundle``, ``openssh_key``, ``openpgp_key``,
    ``json_web_key``, ``signed_token`` and ``encoded``. Public keys, certificates, unsigned tokens and corrupt keys
    are not reported. Secrets are sorted by start offset, with regex-only kinds first on ties. Spans of different
    kinds may overlap.

    Null or empty text has no secrets, long text is never truncated, and malformed UTF-8 is read as U+FFFD.
    Each input row produces one output row, including duplicates and rows with a null id; empty input produces
    no rows. Other columns pass through, nulls included, but an existing ``secrets`` column is replaced.
    """

    def scan_batch(batch: pa.RecordBatch) -> list:
        secrets_by_row = [[]] * len(batch)
        for row, text in _iter_candidate_texts(batch["text"]):
            secrets_by_row[row] = scan_text(text)
        return [secrets_by_row]

    return add_batch_columns(
        docs, {"text": make_valid_utf8("text")}, f"secrets {SECRETS_TYPE}", scan_batch
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the spans of ``text`` reported by `find_secrets` with ``mask``, and add an ``n_secrets`` column.

    Overlapping or adjacent spans share one mask, and null text stays null. Edge cases and other columns are
    handled as in `find_secrets`, but ``text`` moves after the pass-through columns.
    """

    def redact_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        counts = np.zeros(len(batch), np.int64)
        for row, text in _iter_candidate_texts(batch["text"]):
            secrets = scan_text(text)
            clean_segments = []
            max_end = 0
            for start, end, _ in secrets:
                if start > max_end or not clean_segments:
                    clean_segments.append(text[max_end:start])
                max_end = max(max_end, end)
            texts[row], counts[row] = mask.join([*clean_segments, text[max_end:]]), len(
                secrets
            )
        return [texts, counts]

    return add_batch_columns(
        docs,
        {"text": make_valid_utf8("text")},
        "text string, n_secrets bigint",
        redact_batch,
    )


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Iterate over (row index, text) pairs for the texts that match ``CANDIDATE_PATTERN``."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        .fill_null(False)
        .to_numpy(False)
    )
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def scan_text(text: str) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start offset."""
    secrets = [
        Secret(*match.span(), kind)
        for kind, (pattern, min_length) in REGEX_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    secrets += _scan_encoded_runs(text, "[A-Za-z0-9+/]", 6, _decode_base64)
    secrets += _scan_encoded_runs(
        text,
        "[0-9A-Fa-f]",
        4,
        lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2]),
    )
    for token in re.finditer(
        rf"(?<![\w-])({JWT_HEADER_PATTERN})\.[\w-]*\.([\w-]+)", text, re.ASCII
    ):
        with contextlib.suppress(ValueError, LookupError, TypeError, RecursionError):
            if (
                len(_decode_base64(token[2]))
                in SIGNATURE_BYTES[json.loads(_decode_base64(token[1]))["alg"]]
            ):
                secrets.append(Secret(*token.span(), "signed_token"))
    if JWK_TYPE_MARKER in text:
        json_matches = re.finditer(r"\{[^{}]*+\}", text)
        secrets += [
            Secret(*match.span(), "json_web_key")
            for match in json_matches
            if _is_private_jwk(match[0])
        ]
    return sorted(secrets, key=lambda secret: secret.start)


def _is_private_jwk(json_text: str) -> bool:
    """Check whether a JSON object is a JWK (RFC 7518 and 8037) with consistent private and public parameters."""
    with contextlib.suppress(ValueError, LookupError, TypeError, RecursionError):
        key = json.loads(json_text)
        if key["kty"] == "oct":
            return len(_decode_base64(key["k"])) >= 16
        if key["kty"] in ("EC", "OKP"):
            return 32 <= len(_decode_base64(key["d"])) == len(_decode_base64(key["x"]))
        rsa_params = {
            name: int.from_bytes(_decode_base64(key[name]))
            for name in "ndpq"
            if name in key
        }
        factors_valid = (
            "p" not in rsa_params
            or rsa_params["p"] * rsa_params["q"] == rsa_params["n"]
        )
        return (
            key["kty"] == "RSA"
            and 2**256 < rsa_params["d"] < rsa_params["n"]
            and factors_valid
        )
    return False


def _decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def _scan_encoded_runs(
    text: str, char_class: str, bits_per_char: int, decode: Callable[[str], bytes]
) -> Iterator[Secret]:
    """Decode long encoded runs across literal or escaped line breaks, and check for a secret at each line start."""
    line_pattern = (
        rf"(?:{char_class}{{4}}){{{MIN_ENCODED_CHARS // 4},}}+(?:\s|\\[rn])++"
    )
    for run in re.finditer(
        rf"(?<!\\)(?={char_class}{{{MIN_ENCODED_CHARS}}})(?:{line_pattern})*+{char_class}*+",
        text,
        re.ASCII,
    ):
        lines = list(re.compile(rf"(?<!\\){char_class}+").finditer(text, *run.span()))
        line_offsets = [0, *itertools.accumulate(len(line[0]) for line in lines)]
        data = memoryview(decode("".join(line[0] for line in lines)))
        matched_end = 0
        scanned_end = 0
        for line, start in zip(
            lines, (offset * bits_per_char // 8 for offset in line_offsets)
        ):
            if start < matched_end:
                continue
            kind, size = _detect_private_key(data[start:])
            if not kind and start >= scanned_end:
                size = re.match(rb"[\t-\r -~]*", data[start:]).end()
                nested_secrets, scanned_end = (
                    scan_text(str(data[start : start + size], "ascii"))
                    if size > 6
                    else []
                ), start + size
                kind = (
                    "encoded"
                    if any(secret.kind != "hex" for secret in nested_secrets)
                    else None
                )
            if kind:
                matched_end = start + size
                chars_consumed = math.ceil(8 * matched_end / bits_per_char)
                last_line = bisect.bisect_left(line_offsets, chars_consumed) - 1
                end = (
                    lines[last_line].start() + chars_consumed - line_offsets[last_line]
                )
                yield Secret(
                    line.start(), re.compile("={0,2}").match(text, end).end(), kind
                )


def _detect_private_key(data: memoryview) -> tuple[str | None, int]:
    """Return the kind and byte size of the private key at the start of ``data``; the kind is None if none is found."""
    with contextlib.suppress(ValueError, IndexError):
        if data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC:
            return "openssh_key", _parse_openssh_key_size(data)
        if data[0] == SEQUENCE:
            _, content, rest = _parse_der_element(data)
            return _classify_der_key(*_parse_der_elements(content)), len(data) - len(
                rest
            )
        if _parse_pgp_packet(data)[0] in PGP_SECRET_PACKETS:
            return _detect_pgp_key(data)
    return None, 0


def _split_bytes(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    if size > len(data):
        raise ValueError("A length reaches beyond its container.")
    return data[:size], data[size:]


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse the first DER element and return its tag, its content and the remaining bytes."""
    if data[1] < 0x80:
        return data[0], *_split_bytes(data[2:], data[1])
    length, rest = _split_bytes(data[2:], data[1] - 0x80)
    return data[0], *_split_bytes(rest, int.from_bytes(length))


def _parse_der_elements(data: memoryview) -> tuple[list[int], list[memoryview]]:
    """Parse all of ``data`` as consecutive DER elements and return their tags and contents."""
    tags, contents = [], []
    while data:
        tag, content, data = _parse_der_element(data)
        tags.append(tag)
        contents.append(content)
    return tags, contents


def _classify_der_key(tags: list[int], fields: list[memoryview]) -> str | None:
    """Return the private key kind that matches a DER sequence's layout (RFC 8017, 5915, 5958 and 7292), or None."""

    def parse_oid(sequence: memoryview) -> bytes:
        inner_tags, inner_fields = _parse_der_elements(sequence)
        return bytes(inner_fields[0]) if inner_tags[0] == IDENTIFIER else b""

    version, *numbers = map(int.from_bytes, fields)
    if tags == [INTEGER] * 9 and version == 0:
        modulus, _, _, first_prime, second_prime, *_ = numbers
        return "rsa_key" if 0 < modulus == first_prime * second_prime else None
    if tags == [INTEGER] * 6 and version == 0:
        prime, subgroup_order, *_ = numbers
        return "dsa_key" if subgroup_order > 1 and prime % subgroup_order == 1 else None
    if tags[:2] == [INTEGER, OCTETS] and version == 1:
        return "ec_key" if 20 <= len(fields[1]) <= 72 else None
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS] and version <= 1:
        return (
            "pkcs8_key"
            if parse_oid(fields[1]) and len(_parse_der_elements(fields[2])[0]) == 1
            else None
        )
    if tags == [SEQUENCE, OCTETS]:
        return (
            "encrypted_key"
            if parse_oid(fields[0]).startswith(
                (PKCS_OID_PREFIX + bytes([5]), PKCS_OID_PREFIX + bytes([12]))
            )
            else None
        )
    if tags[:2] == [INTEGER, SEQUENCE] and version == 3:
        return (
            "pkcs12_bundle"
            if parse_oid(fields[1]).startswith(PKCS_OID_PREFIX + bytes([7]))
            else None
        )
    return None


def _parse_openssh_key_size(data: memoryview) -> int:
    """Parse an OpenSSH key file (cipher, KDF, KDF options, public keys, private keys) and return its byte size."""

    def read_field(rest: memoryview) -> tuple[memoryview, memoryview]:
        length, rest = _split_bytes(rest, 4)
        return _split_bytes(rest, int.from_bytes(length))

    cipher, rest = read_field(data[len(OPENSSH_MAGIC) :])
    for _ in range(2):
        _, rest = read_field(rest)
    n_keys, rest = _split_bytes(rest, 4)
    for _ in range(int.from_bytes(n_keys)):
        _, rest = read_field(rest)
    private_data, rest = read_field(rest)
    # The private section is padded to whole blocks. If unencrypted, it starts with two identical check integers.
    if (
        not private_data
        or len(private_data) % 8
        or (cipher == b"none" and private_data[:4] != private_data[4:8])
    ):
        raise ValueError("The private part is damaged.")
    return len(data) - len(rest)


def _parse_pgp_packet(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Parse the first OpenPGP packet (old or new format) and return its type, its body and the remaining bytes."""
    if data[0] >> 6 == 2 and data[0] & 3 < 3:
        length, rest = _split_bytes(data[1:], 1 << (data[0] & 3))
        return data[0] >> 2 & 15, *_split_bytes(rest, int.from_bytes(length))
    if data[0] >> 6 != 3 or 224 <= data[1] < 255:
        raise ValueError("This is no packet of a stated length.")
    if data[1] < 192:
        return data[0] & 63, *_split_bytes(data[2:], data[1])
    if data[1] < 224:
        return data[0] & 63, *_split_bytes(
            data[3:], (data[1] - 192) * 256 + data[2] + 192
        )
    return data[0] & 63, *_split_bytes(data[6:], int.from_bytes(data[2:6]))


def _detect_pgp_key(data: memoryview) -> tuple[str | None, int]:
    """Return the kind and byte size of an exported OpenPGP key, stopping at the first invalid or unrelated packet.

    The kind is None unless a packet contains secret key material.
    """
    rest, kind = data, None
    with contextlib.suppress(ValueError, LookupError):
        while (packet := _parse_pgp_packet(rest))[
            0
        ] in PGP_SECRET_PACKETS + PGP_OTHER_PACKETS:
            if packet[0] in PGP_SECRET_PACKETS and _has_pgp_secret(packet[1]):
                kind = "openpgp_key"
            rest = packet[2]
    return kind, len(data) - len(rest)


def _has_pgp_secret(body: memoryview) -> bool:
    """Check whether a key packet holds secret key material (plaintext or encrypted) rather than a smart card stub."""

    def skip_fields(fields: list[str | int], rest: memoryview) -> memoryview:
        for field in fields:
            prefixed_sizes = {
                "bits": 2 + (int.from_bytes(rest[:2]) + 7) // 8,
                "bytes": 1 + rest[0],
            }
            _, rest = _split_bytes(rest, prefixed_sizes.get(field, field))
        return rest

    version, (public_fields, secret_fields) = body[0], PGP_FIELDS[body[5]]
    (s2k_usage,), secret_data = _split_bytes(
        skip_fields(public_fields, body[{4: 6, 6: 10}[version] :]), 1
    )
    if s2k_usage == 0:
        return skip_fields(secret_fields, secret_data) == (
            (sum(secret_data[:-2]) % 65536).to_bytes(2) if version == 4 else b""
        )
    # The string-to-key (S2K) specifier follows the cipher, two length bytes in version 6, and any AEAD mode.
    s2k_offset = 1 + 2 * (version == 6) + (s2k_usage == 253)
    return (
        s2k_usage >= 253
        and secret_data[s2k_offset] in (0, 1, 3, 4)
        and len(secret_data) > s2k_offset + 32
    )
