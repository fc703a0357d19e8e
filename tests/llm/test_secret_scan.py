"""Tests for secret scanning with planted secrets and near misses. All keys, tokens and passwords are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from meterlab.llm.secret_scan import (
    PKCS_OID_PREFIX,
    find_secrets,
    redact_secrets,
    secret_report,
    scan_text,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

RANDOM_BYTES = random.Random(0).randbytes(400_000)


def encode_der(tag, *contents):
    size = sum(map(len, contents))
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + b"".join(contents)
    )


def integers(*numbers):
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_algorithm_identifier(*arcs):
    return encode_der(0x30, encode_der(6, PKCS_OID_PREFIX + bytes(arcs)), encode_der(5))


def make_openssh_key(private_section):
    fields = [
        len(field).to_bytes(4) + field
        for field in (b"none", b"none", b"", RANDOM_BYTES[:51], private_section)
    ]
    return (
        b"openssh-key-v1\0"
        + b"".join(fields[:3])
        + (1).to_bytes(4)
        + b"".join(fields[3:])
    )


def make_pgp_packet(tag, body, framing="new"):
    if framing == "old":
        return bytes([0x80 | tag << 2 | 1]) + len(body).to_bytes(2) + body
    length = (
        bytes([len(body)])
        if len(body) < 192
        else (len(body) - 192 + (192 << 8)).to_bytes(2)
    )
    return (
        bytes([0xC0 | tag])
        + (b"\xff" + len(body).to_bytes(4) if framing == "long" else length)
        + body
    )


def encode_mpis(*numbers):
    return b"".join(
        n.bit_length().to_bytes(2) + n.to_bytes((n.bit_length() + 7) // 8)
        for n in numbers
    )


def encode_unencrypted_secret(secret):
    return b"\0" + secret + (sum(secret) % 65536).to_bytes(2)


def make_jwk(kty, **members):
    encoded = {
        name: base64.urlsafe_b64encode(value).decode().rstrip("=")
        for name, value in members.items()
    }
    return json.dumps({"kty": kty, "key_ops": ["sign"], **encoded}, indent=1)


def make_jwt(header, signature):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_wrapped_base64(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def find_validated_secrets(text):
    return [
        (kind, text[start:end])
        for start, end, kind in scan_text(text)
        if kind not in ("assign", "access", "hex")
    ]


FIRST = int.from_bytes(RANDOM_BYTES[:64])
SECOND = int.from_bytes(RANDOM_BYTES[64:128])
RSA = encode_der(
    0x30, integers(0, FIRST * SECOND, 65537, 3 * FIRST, FIRST, SECOND, 5, 6, 7)
)
PGP_RSA = b"\4" + RANDOM_BYTES[:4] + b"\1" + encode_mpis(FIRST * SECOND, 65537)
PGP_UNENCRYPTED = PGP_RSA + encode_unencrypted_secret(
    encode_mpis(3 * FIRST, FIRST, SECOND, 5)
)
PGP_ECDH = (
    b"\4"
    + RANDOM_BYTES[:4]
    + b"\x12\x0a"
    + RANDOM_BYTES[:10]
    + encode_mpis(FIRST)
    + b"\3\1\x08\7"
)
PGP_ED25519 = b"\6" + RANDOM_BYTES[:4] + b"\x1b" + (32).to_bytes(4) + RANDOM_BYTES[:32]
PGP_USER_ID_PACKETS = make_pgp_packet(
    13, b"Nobody <nobody@example.invalid>"
) + make_pgp_packet(2, RANDOM_BYTES[:140])
PGP_SMARTCARD_STUB = b"\xff\0\x65\0GNU\2\x10" + RANDOM_BYTES[:40]
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, integers(0, FIRST * SECOND + 1, FIRST, 2, 3, 4)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, RANDOM_BYTES[:32]),
        encode_der(0xA0, encode_der(6, RANDOM_BYTES[:8])),
    ),
    "pkcs8_key": encode_der(
        0x30, integers(0), encode_algorithm_identifier(1, 1), encode_der(4, RSA)
    ),
    "encrypted_key": encode_der(
        0x30, encode_algorithm_identifier(5, 13), encode_der(4, RANDOM_BYTES[:200])
    ),
    "pkcs12_bundle": encode_der(
        0x30,
        integers(3),
        encode_algorithm_identifier(7, 1),
        encode_der(0x30, encode_der(4, RANDOM_BYTES[:40])),
    ),
    "openssh_key": make_openssh_key(b"same" * 2 + RANDOM_BYTES[:128]),
    "openpgp_key": make_pgp_packet(5, PGP_UNENCRYPTED)
    + PGP_USER_ID_PACKETS
    + make_pgp_packet(7, PGP_ECDH + encode_unencrypted_secret(encode_mpis(SECOND))),
}
NON_SECRETS = [
    encode_der(
        0x30,
        encode_algorithm_identifier(1, 1),
        encode_der(3, b"\0", encode_der(0x30, integers(FIRST * SECOND, 65537))),
    ),
    encode_der(
        0x30, integers(0, FIRST * SECOND + 2, 65537, 3 * FIRST, FIRST, SECOND, 5, 6, 7)
    ),
    encode_der(
        0x30, integers(0), encode_algorithm_identifier(1, 1), encode_der(4, RSA[:-1])
    ),
    encode_der(
        0x30, encode_algorithm_identifier(1, 11), encode_der(4, RANDOM_BYTES[:32])
    ),
    RSA[:-20],
    make_openssh_key(b"not same" + RANDOM_BYTES[:128]),
    KEYS["openssh_key"][:-9],
    make_pgp_packet(6, PGP_RSA) + PGP_USER_ID_PACKETS,
    make_pgp_packet(5, PGP_RSA + PGP_SMARTCARD_STUB) + PGP_USER_ID_PACKETS,
    make_pgp_packet(5, PGP_UNENCRYPTED[:-2] + b"\0\0"),
    make_pgp_packet(5, PGP_UNENCRYPTED)[:-1],
    make_pgp_packet(5, PGP_ED25519 + b"\0" + RANDOM_BYTES[:33]),
    b"nothing secret in this text, only a checksum: "
    + RANDOM_BYTES[:20].hex().encode(),
    RANDOM_BYTES,
]


def reference_regex_secrets(text):
    """Find the three regex-only secret types using their full patterns."""
    rules = [
        (
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_exact_key_span_across_encodings(kind):
    key = KEYS[kind]
    base64_variants = [
        encode_wrapped_base64(key, line_break)
        for line_break in ("", "\n", "\r\n    ", "\\n", " ")
    ]
    for encoded in [
        *base64_variants,
        key.hex(),
        "\n".join(textwrap.wrap(key.hex().upper(), 60)),
    ]:
        for prefix, suffix in [
            ("", ""),
            ("é🙂 -----\n", "\n-----END"),
            ("-----\\n", "\\n-----"),
            ('"', " and more"),
        ]:
            assert find_validated_secrets(prefix + encoded + suffix) == [
                (kind, encoded)
            ]


def test_detects_keys_in_adjacent_base64_blocks_and_nested_encodings():
    short_key = encode_wrapped_base64(
        encode_der(0x30, integers(1), encode_der(4, RANDOM_BYTES[:41]))
    )
    noise = encode_wrapped_base64(RANDOM_BYTES[:96])
    assert (
        find_validated_secrets("\n".join([noise, short_key, short_key, noise]))
        == [("ec_key", short_key)] * 2
    )
    payloads = (
        f"-----BEGIN KEY-----\n{encode_wrapped_base64(RSA)}\n-----END KEY-----\n",
        "user=nobody;password=made-up-value",
    )
    for text in payloads:
        for encoded in (
            encode_wrapped_base64(text.encode()),
            text.encode().hex(),
            encode_wrapped_base64(encode_wrapped_base64(text.encode()).encode()),
        ):
            assert find_validated_secrets(f"data: {encoded}.") == [("encoded", encoded)]


@pytest.mark.parametrize("framing", ["old", "new", "long"])
def test_detects_encrypted_and_unencrypted_openpgp_keys_and_subkeys_after_smartcard_stub(
    framing,
):
    bodies = [
        PGP_UNENCRYPTED,
        PGP_RSA + b"\xfe\x09\3" + RANDOM_BYTES[:200],
        PGP_ECDH + b"\xfd\x09\2\4" + RANDOM_BYTES[:80],
        PGP_ED25519 + b"\0" + RANDOM_BYTES[32:64],
        PGP_ED25519 + b"\xfd\x26\x09\2\x14\4" + RANDOM_BYTES[:82],
    ]
    for body in bodies:
        primary_stub = (
            make_pgp_packet(5, PGP_RSA + PGP_SMARTCARD_STUB, framing)
            + PGP_USER_ID_PACKETS
        )
        for key in (
            make_pgp_packet(5, body, framing) + PGP_USER_ID_PACKETS,
            primary_stub + make_pgp_packet(7, body, framing),
        ):
            armored = f"-----BEGIN-----\nComment: made up\n\n{encode_wrapped_base64(key)}\n=AbCd\n-----END-----"
            assert find_validated_secrets(armored) == [
                ("openpgp_key", encode_wrapped_base64(key))
            ]


def test_jwk_requires_private_member_consistent_with_public_members(spark):
    rsa = {"n": (FIRST * SECOND).to_bytes(128), "e": b"\1\0\1"}
    private_keys = [
        make_jwk("RSA", **rsa, d=RANDOM_BYTES[:120]),
        make_jwk(
            "RSA",
            **rsa,
            d=RANDOM_BYTES[:120],
            p=RANDOM_BYTES[:64],
            q=RANDOM_BYTES[64:128],
        ),
        make_jwk(
            "EC", x=RANDOM_BYTES[:32], y=RANDOM_BYTES[32:64], d=RANDOM_BYTES[64:96]
        ),
        make_jwk("OKP", x=RANDOM_BYTES[:57], d=RANDOM_BYTES[57:114]),
        make_jwk("oct", k=RANDOM_BYTES[:16]),
    ]
    non_secrets = [
        make_jwk("RSA", **rsa),
        make_jwk(
            "RSA", **rsa, d=RANDOM_BYTES[:120], p=RANDOM_BYTES[:64], q=RANDOM_BYTES[:64]
        ),
        make_jwk("EC", x=RANDOM_BYTES[:32], y=RANDOM_BYTES[32:64]),
        make_jwk("EC", x=RANDOM_BYTES[:32], y=RANDOM_BYTES[32:64], d=b"..."),
        *[
            '{"kty": "oct", "k": 7}',
            '{"kty": "oct", "k": ["a"]}',
            '{"kty": "oct", "k": "é"}',
            '{"kty"}',
            "{" * 100_000,
        ],
    ]
    texts = [
        f'🙂 {{"keys": [{key}, {non_secrets[0]}]}}'
        for key in private_keys + non_secrets
    ] + [private_keys[-1]]
    rows = find_secrets(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
    ).collect()
    actual = [
        (kind, row.text[start:end]) for row in rows for start, end, kind in row.secrets
    ]
    assert actual == [
        ("json_web_key", key) for key in [*private_keys, private_keys[-1]]
    ]


def test_non_secrets_fail_validation():
    for data in NON_SECRETS:
        assert (
            find_validated_secrets(encode_wrapped_base64(data))
            == find_validated_secrets(data.hex())
            == []
        )


def test_jwt_requires_valid_header_and_matching_signature_length():
    for algorithm, signature_size in (("HS256", 32), ("ES512", 132), ("RS256", 256)):
        token = make_jwt(
            {"alg": algorithm, "typ": "JWT"}, RANDOM_BYTES[:signature_size]
        )
        assert find_validated_secrets(f"Bearer {token}.") == [("signed_token", token)]
    headers = [
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"typ": "no algorithm"},
    ]
    assert (
        find_validated_secrets(
            " ".join(make_jwt(header, RANDOM_BYTES[:32]) for header in headers)
            + " eyewitnesses.example.invalid"
        )
        == []
    )


def test_regex_secrets_match_reference_on_edge_cases(spark):
    hex_digits = RANDOM_BYTES[:12].hex()
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂é Api_Key' :  '{hex_digits}' {hex_digits[1:]} PASSWD=12345 secret=token=123456",
    ]
    texts += ["to\N{KELVIN SIGN}en=abcdefg \N{LATIN SMALL LETTER LONG S}ecret=abcdefg"]
    texts += [
        f"token=AKIA{'X' * 16} AKIA{'X' * 15}",
        f"{generate_prose(1, 100_000)} password: made-up",
        "a" * 200_000,
    ] * 2
    docs_df = spark.createDataFrame([(None, text) for text in texts], DOCUMENTS_SCHEMA)
    result_df = find_secrets(
        docs_df.withColumns({"secrets": lit(1), "kind": lit(None).cast("int")})
    )
    assert result_df.columns == ["doc_id", "text", "kind", "secrets"]
    assert [(row.text, row.secrets) for row in result_df.collect()] == [
        (text, reference_regex_secrets(text)) for text in texts
    ]
    assert find_secrets(docs_df.limit(0)).collect() == []


def test_redaction_masks_overlapping_secrets_once(spark):
    texts = [
        None,
        "clean",
        f"{encode_wrapped_base64(RSA)} é token='{RANDOM_BYTES[:20].hex()}'!",
    ]
    rows = redact_secrets(
        spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA), "#"
    ).collect()
    assert rows == [(0, None, 0), (1, "clean", 0), (2, "# é #'!", 3)]


def test_secret_report_matches_reference_on_sample_documents(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    expected = []
    for doc in pq.read_table(f"{larger_data_dir}/documents.parquet").to_pylist():
        secrets = reference_regex_secrets(doc["text"])
        spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in secrets)
        counts = [
            [secret[2] for secret in secrets].count(kind)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected) and sorted(
        secret_report(spark, larger_data_dir).collect()
    ) == sorted(expected)
