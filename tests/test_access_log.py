"""Reading single log lines. All lines and tokens are made up for the tests, many of them broken on purpose."""

from datetime import date

import pytest

from porchlight.functions.requests import agent_value, search_values, viewed_article
from porchlight.functions.tokens import TokenCipher
from porchlight.jobs import logs
from porchlight.jobs.layout import QUARANTINE
from porchlight.operators import access_log, history
from porchlight.plans.defaults import SAMPLE_CIPHER
from tests.helpers import (
    assert_expression_cases,
    assert_rows_equal,
    make_df,
    session_time_zone,
)
from tests.model import make_aes_cipher
from tests.odd_tables import make_log_line, encrypt_token

DAY = date(2024, 3, 1)


def _make_access_log_df(spark, *lines):
    return make_df(
        spark, "access_log", [(n, DAY, line) for n, line in enumerate(lines)]
    )


def test_trailing_tabs_do_not_count_toward_required_fields(spark):
    no_agent_line = make_log_line(agent="").removesuffix("-")
    log_df = _make_access_log_df(
        spark,
        "",
        no_agent_line,
        make_log_line(uri="/a") + "\t\t",
        make_log_line(request="GET  /a"),
        make_log_line(request="-"),
    )
    assert_rows_equal(
        access_log.parse_requests(log_df).select("line_id", "uri"),
        [(2, "/a"), (3, ""), (4, "")],
    )


def test_extracts_user_agent_value_by_key(spark):
    cases = {
        "app=demo;p=android": "android",
        "app=demo;av=1": "demo",
        "x=1;p=;p=ios;p=web": "ios",
        "P=1;p=": "",
        "": "",
    }
    assert_expression_cases(spark, agent_value("given", "p"), cases)


def test_parses_search_parameters(spark):
    cases = {
        "city_id=1&bedroom_id=3&price_id=6&page=2": ("1", "", "", "", "2", "5"),
        "block_id=4&block_id=5&block_id=": ("", "", "5", "", "", ""),
        "bedroom_id=99&price_id=02&district_id=0": ("", "0", "", "", "0", "0"),
        "city_id=1==&city_id=2=3&xcity_id=4&community_id=%41": (
            "1",
            "",
            "",
            "%41",
            "",
            "",
        ),
        "page=2?city_id=1": ("",) * 6,
        "": None,
    }
    assert_expression_cases(
        spark,
        search_values("given"),
        {f"/mobile/member/inventories/list?{q}": v for q, v in cases.items()},
    )


def test_extracts_article_id_from_detail_page_uri(spark):
    cases = {
        "inventories/7/0055": 55,
        "inventory/detail/7/55": 55,
        "inventories/7/55?x": None,
        "inventories/7/55/": None,
    }
    cases |= {
        "inventories/55": None,
        "inventories/7/" + "9" * 19: None,
        "inventories/7/５": None,
    }
    assert_expression_cases(
        spark,
        viewed_article("given"),
        {f"/mobile/member/{path}": article_id for path, article_id in cases.items()},
    )


def test_extracts_user_id_from_encrypted_token(spark):
    encrypt = make_aes_cipher(spark, encrypting=True)
    payloads = {
        '{"user_id":42}': "42",
        '{"user_id":"4 2"}': "4 2",
        '{"user_id":"2.5"}': "2.5",
        '{"user_id":1234}': "1234",
        '{"user_id":' + "9" * 30 + "}": "9" * 30,
        "%7B%22user_id%22%3A+%22a+b%22%7D": "a b",
        '{"user_id":"a+b%21"}': "a+b%21",
        **dict.fromkeys(
            (
                '{"user_id":2.5}',
                '{"user_id":true}',
                '{"user_id":null}',
                '{"user_id":[1]}',
            ),
            "",
        ),
        **dict.fromkeys(
            (
                '[{"user_id":1}]',
                '{"user_id":1}}',
                '{"User_id":1}',
                '{"user_id":1',
                "100%",
            ),
            "",
        ),
    }
    user_id_by_token = {
        encrypt_token(encrypt, payload, padding): user_id
        for payload, user_id in payloads.items()
        for padding in (b"\0", b" ")
    }
    user_id_by_token |= dict.fromkeys(
        (
            "",
            "-",
            "====",
            "AAAA",
            "A" * 22 + "==",
            "é" * 12,
            encrypt_token(encrypt, "{}")[:-2],
        ),
        "",
    )
    requests_df = make_df(
        spark, "line_id bigint, token string", enumerate(user_id_by_token)
    )
    assert_rows_equal(
        access_log.with_user_id(requests_df, SAMPLE_CIPHER).drop("line_id"),
        user_id_by_token.items(),
    )


def test_cipher_validates_key_length_and_hides_key_in_repr():
    assert "key-0001" not in repr(SAMPLE_CIPHER)
    with pytest.raises(ValueError):
        TokenCipher(b"short", b"0" * 16)


def test_date_columns_are_independent_of_session_time_zone(spark):
    timestamps = (
        "[2024-02-29T10:59:59-05:00]",
        "[2024-02-29T16:00:00+00:00]",
        "[2024-02-30T10:00:00+08:00]",
        "-",
    )
    with session_time_zone(spark, "America/Los_Angeles"):
        result_df = access_log.with_date_columns(
            access_log.parse_requests(
                _make_access_log_df(
                    spark, *(make_log_line(time=ts) for ts in timestamps)
                )
            )
        )
        assert_rows_equal(
            result_df.select(
                "epoch_ms", "event_day", "previous_day", "file_key", "is_late"
            ),
            [
                (1709222399000, date(2024, 2, 29), date(2024, 2, 28), "20240229", True),
                (1709222400000, DAY, date(2024, 2, 29), "20240301", False),
                *[(None,) * 5] * 2,
            ],
        )


def test_rejected_lines_are_quarantined_once(odd, store):
    for _ in range(2):
        logs.audit_log_lines(odd.tables["access_log"], SAMPLE_CIPHER, store)
    rejected = [
        (line.line_id, line.outcome)
        for line in odd.world.lines
        if line.outcome != "valid"
    ]
    assert_rows_equal(store.read(QUARANTINE).select("line_id", "outcome"), rejected)
