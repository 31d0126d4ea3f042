"""Tests that flat JSON objects are read without a parser and all other input falls back to the parser."""

from porchlight.functions.json_text import extract_flat_json_field
from porchlight.functions.tokens import claim
from tests.helpers import assert_expression_cases

# Synthetic token payloads.
PLAIN_JSON_CASES = {
    '{"user_id":42}': "42",
    '{"a": null, "user_id": -7, "b": "x,y:}"}': "-7",
    '{"user_id":" 007 ","v":true}': " 007 ",
    '{"user_id":""}': "",
}
COMPLEX_JSON_CASES = {
    '{"inviter":{"user_id":1},"user_id":2}': "2",
    '{"user_id":"\\u0031"}': "1",
    '{"user_id":1,"user_id":1}': "1",
    '{"user_id":007}': "",
    '{"user_id":1.5}': "",
    '{"user_id":true}': "",
    '{"user_id":1,}': "",
    '{"user_id":1}}': "",
    '{"USER_ID":1}': "",
}


def test_only_plain_objects_bypass_json_parser(spark):
    assert_expression_cases(
        spark,
        extract_flat_json_field("given", "user_id"),
        PLAIN_JSON_CASES | dict.fromkeys(COMPLEX_JSON_CASES),
    )
    assert_expression_cases(
        spark, claim("given", "user_id"), PLAIN_JSON_CASES | COMPLEX_JSON_CASES
    )
