"""Generate small input tables with dirty data and edge cases. All log lines, tokens and cells are synthetic.

Low user, city and listing cardinality makes resets, duplicates and ties frequent. The data is skewed so that one
user accounts for a third of the rows.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from porchlight.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table
from tests.model import make_aes_cipher

USERS = [7, 7, 7, 7, 1, 2, 3, 90, 97, 0, -4, 5_000_000_000]
LISTINGS = [*range(1, 13), 6_000_000_000]
DAYS = [
    date(2024, 2, 27),
    date(2024, 2, 28),
    date(2024, 3, 7),
    date(2024, 3, 8),
    date(2024, 3, 9),
    date(2024, 3, 10),
]
TIMES = [
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 5, 1, 2, 3, 450),
    datetime(2024, 3, 10, 2, 30),
]
PRICES = [
    -1,
    0,
    1_499_999,
    1_500_000,
    3_000_000,
    3_500_000,
    10_000_000,
    1_000_000_000,
    10_000_000_000,
]
MALFORMED_CELLS = [
    "",
    "null",
    "[]",
    "{}",
    '{"1":',
    '{"1":"2"}}',
    '{"1":"2"} x',
    "{'1':'2'}",
    '"text"',
]


def encrypt_token(encrypt, text: str, pad_byte: bytes = b"\0") -> str:
    """Pad and encrypt ``text``, and return it as a Base64-encoded token."""
    plaintext = text.encode()
    return base64.b64encode(
        encrypt(plaintext + pad_byte * (-len(plaintext) % 16))
    ).decode()


def make_log_line(
    token="",
    uri="/",
    time="[2024-03-01T10:00:00+08:00]",
    agent="app=demo;ccid=1",
    request=None,
) -> str:
    """Build a tab-separated access log line with 17 fields."""
    request = f"GET {uri} HTTP/1.1" if request is None else request
    return "\t".join(
        [*"-----", time, "api.example.com", request, *"------", token, agent, "-"]
    )


class _EdgeCaseGenerator:
    def __init__(self, spark, seed: int):
        self.random = random.Random(seed)
        self.encrypt = make_aes_cipher(spark, encrypting=True)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, *choices):
        return None if self.random.random() < 0.1 else self.pick(*choices)

    def joined(self, separator: str, *choices, most: int = 3) -> str:
        return separator.join(
            str(self.pick(*choices)) for _ in range(self.random.randint(0, most))
        )

    def token(self) -> str:
        user = self.pick(*USERS)
        payload = json.dumps({"user_id": user})
        edge_case_payload = self.pick(
            '{"user_id":"007"}',
            '{"user_id":"访客"}',
            '{"user_id":7.0}',
            '{"user_id":true}',
            '{"a":{"user_id":1}}',
        )
        token = encrypt_token(
            self.encrypt,
            self.pick(*[payload] * 5, quote_plus(payload), edge_case_payload),
            self.pick(b"\0", b" "),
        )
        return self.pick(*[token] * 20, "", "-", token[:-4])

    def uri(self) -> str:
        params = (
            "city_id=1",
            "city_id=2",
            "city_id=0",
            "block_id=11",
            "block_id=",
            "district_id=1",
            "bedroom_id=3",
        )
        edge_case_params = (
            "bedroom_id=99",
            "price_id=6==",
            "price_id=2=3",
            'community_id=花"\\{}',
            "=",
            "",
        )
        article_id = self.pick(*range(1, 18), "003", "9" * 25)
        search_uri = "/mobile/member/inventories/list?" + self.joined(
            "&", *params, *edge_case_params, most=5
        )
        view_uris = (
            f"/mobile/member/inventories/1/{article_id}",
            f"/mobile/member/inventory/detail/0/{article_id}",
        )
        return self.pick(
            search_uri, search_uri, *view_uris, f"{view_uris[0]}/", "/home", ""
        )

    def access_log(self):
        for line_id in range(-20, 400):
            utc_offset = self.pick("+08:00", "+08:00", "-05:30")
            timestamp = self.pick(
                *(f"[{day}T18:00:00{utc_offset}]" for day in DAYS),
                "-",
                "[2024-02-30T10:00:00+08:00]",
            )
            agent = self.pick(
                *(f"app=a;ccid={city};p=ios" for city in (1, 1, 2, 2, 0, "01", "")),
                "xccid=2",
                "app=a",
            )
            line = make_log_line(self.token(), self.uri(), timestamp, agent)
            yield line_id * 300_000, self.pick(*DAYS), self.pick(
                *[line] * 20, line + "\t\t", line[:40], ""
            )
        yield 2**62, date(2024, 3, 11), "a day without requests "

    def history_lines(self):
        for _ in range(300):
            user = self.pick(
                *USERS, *range(10, 30), "007", "dev-A", "dev-a", "g:1", "", "9" * 25
            )
            item = self.pick(*LISTINGS, *range(20, 50), "01", "1 ", "房", "𝄞", "～", "")
            suffix = self.pick(
                "\t1",
                "\t1",
                "\t2",
                "\t5",
                "\t0",
                "\t-1",
                "\t+3\tx",
                "\t2.0",
                "\t\\N",
                "",
            )
            yield self.pick(
                "listing", "listing", "listing", "community", "other feed"
            ), f"{user}\t{item}{suffix}"
        yield from [
            ("listing", ""),
            ("listing", "lonely\tunseen\t1"),
            ("listing", "55\t555\t0"),
            ("", "a\tb"),
        ]

    def demand_fields(self) -> tuple:
        min_price, max_price = self.pick(
            (3_000_000, 4_000_000), (0, 1_500_000), (0, 7), (None, 1_500_000)
        )
        delimited_fields = (
            self.joined(";", 1, 1, 2, 0, "", " 1"),
            self.joined(";", 0, 0, 11, 21, ""),
            self.joined(";", 2, 3, 0, ""),
        )
        return (
            self.maybe(1, 2, 0),
            *map(self.maybe, delimited_fields),
            min_price,
            max_price,
        )

    def cells_of_user(self):
        def generate_score():
            return self.pick("50", "7", 12, "0", "NaN", None, -3, "007", 2.5, "9" * 16)

        def generate_need():
            field_names = (
                "city",
                "district",
                "block",
                "community",
                "bedrooms",
                "price",
            )
            attributes = {
                name: self.maybe("1", "2", 2, "0", "11", "2;3")
                for name in field_names
                if self.maybe(1)
            }
            return attributes | {"cnt": generate_score()}

        for tag in ("city", "block", "bedrooms", "price", "orientation"):
            yield "tags", tag, {
                self.pick(
                    "1", "2", "5", "10", "11", "0", "", '}南"\t{'
                ): generate_score()
                for _ in range(4)
            }
        yield "needs", "actionNeeds", dict(
            enumerate(
                [
                    generate_need(),
                    generate_need(),
                    generate_need(),
                    {},
                    {},
                    None,
                    [1],
                    '{"cnt":"5"}',
                ]
            )
        )
        for name, separator in zip(
            ("like", "likeMarketing", "visitItem", "link"), ";;,,"
        ):
            yield "dimension", f"{name}Inventorys", {
                f"{name}Inventorys": self.joined(separator, 1, 2, 3, "04", " 5", "x")
            }
        field_names = (
            "cityId",
            "districtId",
            "blockId",
            "bedrooms",
            "lowerPrice",
            "upperPrice",
        )
        yield "dimension", "userDemand", dict(zip(field_names, self.demand_fields()))
        entries = (
            {"updated_at": "2024-02-01 00:00:00.0"},
            {"updated_at": "2024-03-01 00:00:00"},
            {"updated_at": "x"},
            {},
        )
        yield "dimension", "memberDemand", {self.pick("1", "2"): self.pick(*entries)}
        for name in ("visitItem", "link"):
            yield "modelState", f"{name}InventorysRecord", {
                self.pick(*map(str, DAYS), "2024-3-9"): {"status": "1"}
            }

    def profile_cells(self):
        for user in ("7", "1", "2", "90", "97", "007", "5000000000", "stranger"):
            for written_at in (datetime(2024, 2, 1), datetime(2024, 2, 19)):
                for family, qualifier, content in self.cells_of_user():
                    valid_json = json.dumps(
                        content, ensure_ascii=self.pick(True, False)
                    )
                    text = self.maybe(valid_json) or self.pick(*MALFORMED_CELLS)
                    if self.maybe(1):
                        yield user, family, qualifier, text, written_at

    def _listing(self, listing_id: int) -> dict:
        timestamps = {
            "created_at": self.maybe(*TIMES[:3]),
            "updated_at": self.maybe(*TIMES),
        }
        return {
            "id": listing_id,
            "city_id": self.maybe(1, 2),
            "price": self.maybe(*PRICES),
            "area": self.maybe(88.5),
            **timestamps,
        }

    def inventory(self):
        return [
            self._listing(i)
            | {"house_id": self.maybe(*range(7)), "status": self.maybe(2, 2, 1)}
            for i in LISTINGS[1:]
        ]

    def marketing_inventory(self):
        columns = ("district_id", "block_id", "community_id", "bedrooms")
        return [
            self._listing(i) | {column: self.maybe(0, 1, 2, 11) for column in columns}
            for i in LISTINGS[::2]
        ]

    def house(self):
        return [
            {
                "id": i,
                "community_id": self.maybe(*range(8)),
                "bedrooms": self.maybe(0, 2, 3),
            }
            for i in range(1, 7)
        ]

    def community(self):
        return [
            (1, 1, 1, 11),
            (2, 1, 1, 11),
            (3, 2, 1, 12),
            (4, 2, 2, 21),
            (5, None, 2, 22),
            (6, 1, 2, 0),
            (9, 1, None, 5),
        ]

    def inventory_level(self):
        return [
            (self.maybe(*LISTINGS), self.maybe("A", "B", "D", "a", "", " A", "Ａ"))
            for _ in range(14)
        ]

    def article(self):
        return [
            (i, self.maybe(*LISTINGS), self.maybe(1, 1, 1, 2, 2, 3))
            for i in (*range(16), 4, 5)
        ]

    def member_likes(self):
        for _ in range(60):
            yield self.maybe(*USERS), self.maybe(*LISTINGS), self.maybe(
                0, self.pick(*range(18))
            ), self.maybe(1, 1, 0)

    def member_demand(self):
        return [
            (i, self.maybe(*USERS), *self.demand_fields(), self.maybe(*TIMES))
            for i in range(40, 0, -1)
        ]

    def user_daily(self):
        for _ in range(120):
            delimited_fields = (
                self.maybe(self.joined(",", 1, 2, 3, 4, "02", "null", "", most=4))
                for _ in range(2)
            )
            yield self.maybe(*USERS), *delimited_fields, self.pick(*DAYS) - timedelta(
                days=1
            )

    def embeddings(self):
        invalid_vectors = [
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, float("nan")],
            [float("-inf"), 1.0],
        ]
        valid_vectors = [
            [self.random.gauss(0, 1) for _ in range(self.pick(3, 3, 3, 4))]
            for _ in range(150)
        ]
        return list(
            enumerate(
                invalid_vectors
                + [[1.0, 2.0, 3.0]] * 110
                + [[2.0, 4.0, 6.0], [-5.0]]
                + valid_vectors,
                start=-3,
            )
        )


def write_edge_case_tables(spark, output_dir: Path, seed: int = 0) -> Path:
    """Write all input tables to ``output_dir`` as Parquet files and return the directory."""
    generator = _EdgeCaseGenerator(spark, seed)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, getattr(generator, table_name)()),
            output_dir / f"{table_name}.parquet",
        )
    return output_dir
