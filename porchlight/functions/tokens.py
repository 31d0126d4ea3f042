"""Decoding of the app's session tokens: JSON objects encrypted with unpadded AES-CBC and encoded as Base64."""

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.caching import built_once
from porchlight.functions.json_text import (
    is_json_string,
    json_object,
    let,
    extract_flat_json_field,
    string_fields_schema,
)

_AES_BLOCK_BYTES = 16


@dataclass(frozen=True)
class TokenCipher:
    """The AES key and initialisation vector that the app uses to encrypt tokens."""

    key: bytes = field(repr=False)
    iv: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.key) not in (16, 24, 32) or len(self.iv) != _AES_BLOCK_BYTES:
            raise ValueError(
                "an AES key has 16, 24 or 32 bytes and its initialisation vector 16"
            )


@built_once
def token_bytes(text: str) -> Column:
    """Decode a token to its ciphertext; null unless it is standard Base64 of a whole number of AES blocks."""
    token = F.expr(text)
    length = F.octet_length(token)
    padding = token.endswith("=").cast("int") + token.endswith("==").cast("int")
    is_block_aligned = (length % 4 == 0) & (
        (F.shiftright(length, 2) * 3 - padding) % _AES_BLOCK_BYTES == 0
    )
    return F.when(
        is_block_aligned & token.rlike(r"\A[A-Za-z0-9+/]+={0,2}\z"), F.unbase64(token)
    )


def decrypt(spark: SparkSession, ciphertext: str, cipher: TokenCipher) -> Column:
    """Decrypt block-aligned AES-CBC ciphertext and strip the trailing NULs and spaces.

    Spark only decrypts CBC with PKCS padding. An encrypted empty message is two blocks that decrypt to garbage
    followed by valid padding, whatever precedes them, so it is appended and the garbage is truncated afterwards.

    The secrets are passed through scalar subqueries because literals would leak into query plans and event logs.
    """
    secrets_df = spark.createDataFrame(
        pa.table({"key": [cipher.key], "iv": [cipher.iv]})
    )
    secret_exprs = ("key", "iv", "aes_encrypt(X'', key, 'CBC', 'PKCS', iv)")
    key, iv, padding_suffix = (
        secrets_df.selectExpr(expr).scalar() for expr in secret_exprs
    )
    decrypted = F.aes_decrypt(
        F.concat(iv, F.expr(ciphertext), padding_suffix),
        key,
        F.lit("CBC"),
        F.lit("PKCS"),
    )
    padded_text = F.substring(decrypted, 1, F.expr(f"length({ciphertext})")).cast(
        "string"
    )
    return F.regexp_replace(padded_text, r"[\x00 ]+\z", "")


@built_once
def claim(payload: str, name: str) -> Column:
    """Extract a string or integer claim from a decrypted, possibly URL-encoded token; ``''`` if there is none."""

    def parse_claim(text: str) -> Column:
        variant = json_object(text, f"struct<`{name}`:variant>")[name]

        def extract_valid_value(parsed: Column) -> Column:
            value = parsed[name]
            is_valid = value.isNotNull() & (
                value.rlike(r"\A-?[0-9]+\z") | is_json_string(variant)
            )
            return F.when(is_valid, value).when(parsed.isNotNull(), "")

        return let(json_object(text, string_fields_schema([name])), extract_valid_value)

    return F.coalesce(
        extract_flat_json_field(payload, name),
        parse_claim(payload),
        parse_claim(f"try_url_decode({payload})"),
        F.lit(""),
    )
