"""Row-by-row reference implementation of log parsing and the profile service, for results SQL cannot express."""

import base64
import copy
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote_plus

KEY, IV = b"made-up-key-0001", b"made-up-iv-00001"  # Dummy values for the sample data.
EMPTY_ATTRIBUTES = ("",) * 6
POINTS = {
    "search": (0, 0, 10, 10, 10, 10),
    "view": (0, 0, 1, 5, 5, 5),
    "like": (0, 0, 5, 5, 5, 5),
    "marketing_like": (0, 0, 5, 5, 5, 5),
    "visit": (0, 0, 50, 50, 50, 50),
    "link": (0, 0, 30, 30, 30, 30),
    "demand": (0, 0, 20, 0, 20, 20),
}


def make_aes_cipher(spark, encrypting: bool):
    """Return a bytes-to-bytes function backed by the JVM's AES-CBC cipher, without padding."""
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
    cipher.init(
        1 if encrypting else 2,
        crypto.spec.SecretKeySpec(KEY, "AES"),
        crypto.spec.IvParameterSpec(IV),
    )
    return lambda data: bytes(cipher.doFinal(data))


def parse_json_object(text: str) -> dict | None:
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_user_id(token: str, decrypt) -> str:
    try:
        ciphertext = base64.b64decode(token, validate=True)
    except ValueError:
        return ""
    if not ciphertext or len(ciphertext) % 16:
        return ""
    plaintext = decrypt(ciphertext).decode(errors="replace").rstrip("\0 ")
    payload = parse_json_object(plaintext)
    if payload is None:
        payload = parse_json_object(unquote_plus(plaintext)) or {}
    return str(payload["user_id"]) if type(payload.get("user_id")) in (int, str) else ""


def parse_log_date(text: str) -> date | None:
    if not re.fullmatch(
        r"\[\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:[0-5]\d\]", text, re.ASCII
    ):
        return None
    try:
        return (
            datetime.fromisoformat(text[1:-1])
            .astimezone(timezone(timedelta(hours=8)))
            .date()
        )
    except ValueError:
        return None


def parse_search_uri(uri: str) -> tuple | None:
    path, _, query = uri.partition("?")
    if path != "/mobile/member/inventories/list" or not query:
        return None
    pairs = (param.rstrip("=").split("=") for param in query.split("&"))
    params = dict(pair for pair in pairs if len(pair) == 2)

    def decode_option(name: str, max_code: int) -> str:
        return (
            {str(code): str(code - 1) for code in range(2, max_code + 1)}.get(
                params[name], "0"
            )
            if name in params
            else ""
        )

    location_ids = (
        params.get(f"{name}_id", "")
        for name in ("city", "district", "block", "community")
    )
    return *location_ids, decode_option("bedroom_id", 7), decode_option("price_id", 10)


class ParsedLogLine(NamedTuple):
    line_id: int
    log_day: date
    outcome: str
    user: str = ""
    city: str = ""
    uri: str = ""
    day: date | None = None


def _group_by_key(pairs, container=list) -> defaultdict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return defaultdict(
        container, {key: container(values) for key, values in groups.items()}
    )


class ReferenceModel:
    """The input tables loaded as Python objects."""

    def __init__(self, sample):
        get_rows = sample.rows
        decrypt = make_aes_cipher(sample.spark, encrypting=False)
        self._user = cache(lambda token: decode_user_id(token, decrypt))
        self.lines = [
            self._line(*row)
            for row in sample.database.sql(
                "FROM access_log ORDER BY line_id"
            ).fetchall()
        ]
        self.requests = [line for line in self.lines if line.outcome == "valid"]
        self.articles = {row[0]: row[1:3] for row in get_rows("article_listings")}
        self.tags = {row[:2]: row[2:] for row in get_rows("listing_tags")}
        sources = ("like", "marketing_like")
        self.likes = _group_by_key(
            (
                ((str(user), sources[kind]), listing_id)
                for user, listing_id, kind in get_rows("liked_listings")
            ),
            set,
        )
        self.daily = _group_by_key(
            (
                ((str(user), source, day), listing_id)
                for user, source, day, listing_id in get_rows("daily_sets")
            ),
            set,
        )
        self.forms = {
            (str(row[1]), row[3]): row for row in get_rows("demand_forms") if row[-1]
        }
        self.needs = _group_by_key(
            (row[0], ((*row[2:5], "", *row[5:7]), row[7]))
            for row in get_rows("expanded_demands")
        )
        self._start = Profiles()
        for user, kind, *attributes, score in get_rows("stored_profile"):
            self._start.scores[user][kind, *attributes] = score
        self._start.seen = _group_by_key(
            ((row[:2], row[2]) for row in get_rows("stored_sets")), set
        )
        for row in get_rows("merged_writes"):
            self._start.remember_cell(*row[:4])

    def _line(self, line_id: int, log_day: date, text: str) -> ParsedLogLine:
        fields = text.rstrip("\t").split("\t")
        if len(fields) < 16:
            return ParsedLogLine(line_id, log_day, "short")
        user = self._user(fields[14])
        uri = (fields[7].split(" ") + [""])[1]
        city_match = re.search(";ccid=([^;]+)", fields[15]) or re.search(
            "ccid=([^;]+)", fields[15]
        )
        outcome = (
            "no_user"
            if not user
            else "no_uri" if not uri else "valid" if city_match else "no_city"
        )
        return ParsedLogLine(
            line_id,
            log_day,
            outcome,
            user,
            city_match[1] if city_match else "",
            uri,
            parse_log_date(fields[5]),
        )

    def article_of(self, uri: str) -> int | None:
        match = re.fullmatch(
            r"/mobile/member/(?:inventories|inventory/detail)/[0-9]+/([0-9]+)", uri
        )
        return int(match[1]) if match and int(match[1]) in self.articles else None

    def stored(self) -> "Profiles":
        """Return a deep copy of the initial profiles, before any log lines are applied."""
        return copy.deepcopy(self._start)


class Profiles:
    """Profile state for all users, updated one action at a time."""

    def __init__(self):
        self.scores = defaultdict(Counter)
        self.seen = defaultdict(set)
        self.demand_times = {}
        self.gates = {}
        self.fired = defaultdict(list)

    def remember_cell(self, user: str, family: str, qualifier: str, text: str) -> None:
        source_by_qualifier = {
            "visitItemInventorysRecord": "visit",
            "linkInventorysRecord": "link",
        }
        for key, entry in (parse_json_object(text) or {}).items():
            if family == "modelState" and qualifier in source_by_qualifier:
                self.gates[user, source_by_qualifier[qualifier], key] = None
            if (family, qualifier) == ("dimension", "memberDemand"):
                try:
                    self.demand_times[user, key] = datetime.fromisoformat(
                        entry["updated_at"]
                    )
                except (KeyError, TypeError, ValueError):
                    self.demand_times[user, key] = None

    def rows(self) -> list[tuple]:
        return [
            (user, *key, score)
            for user, scores in self.scores.items()
            for key, score in scores.items()
        ]

    def opened_gates(self) -> list[tuple]:
        opened = (
            (key, line_id) for key, line_id in self.gates.items() if line_id is not None
        )
        return [
            (user, source, date.fromisoformat(day), line_id)
            for (user, source, day), line_id in opened
        ]

    def changed_users(self) -> list[tuple]:
        return [
            (*key, len(line_ids), min(line_ids), max(line_ids))
            for key, line_ids in self.fired.items()
        ]

    @staticmethod
    def _tag_keys(indexed_attributes) -> list[tuple[int, tuple]]:
        populated = (
            (index, value)
            for index, value in indexed_attributes
            if value not in ("", "0")
        )
        return [
            (
                index,
                (
                    "tag",
                    *EMPTY_ATTRIBUTES[:index],
                    value,
                    *EMPTY_ATTRIBUTES[index + 1 :],
                ),
            )
            for index, value in populated
        ]

    def act(self, user: str, action: str, attributes: tuple) -> None:
        self.scores[user]["need", *attributes] += 1
        for index, key in self._tag_keys(enumerate(attributes)):
            self.scores[user][key] += POINTS[action][index]

    def act_on_listing(
        self, model: ReferenceModel, user: str, source: str, listing_id: int
    ) -> None:
        self.act(
            user,
            source,
            model.tags.get(
                (listing_id, int(source == "marketing_like")), EMPTY_ATTRIBUTES
            ),
        )

    def search(self, request: ParsedLogLine) -> bool:
        if attributes := parse_search_uri(request.uri):
            self.act(request.user, "search", attributes)
        return attributes is not None

    def view(self, model: ReferenceModel, request: ParsedLogLine) -> bool:
        if (article_id := model.article_of(request.uri)) is not None:
            self.act(
                request.user,
                "view",
                model.tags.get(model.articles[article_id], EMPTY_ATTRIBUTES),
            )
        return article_id is not None

    def compare_set(
        self, model: ReferenceModel, user: str, source: str, current_ids: set
    ) -> bool:
        if new_ids := current_ids - self.seen[user, source]:
            self.seen[user, source] = current_ids
        for listing_id in new_ids:
            self.act_on_listing(model, user, source, listing_id)
        return bool(new_ids)

    def demand(self, model: ReferenceModel, user: str, city: str) -> bool:
        if (user, city) not in model.forms:
            return False
        demand_id, _, _, _, districts, _, bedrooms, price, _, _, updated_at, *_ = (
            model.forms[user, city]
        )
        if self.demand_times.get((user, city), "never") == updated_at:
            return False
        self.demand_times[user, city], scores = updated_at, self.scores[user]
        for need_key in [key for key in scores if key[:2] == ("need", city)]:
            for key in (
                need_key,
                *(key for _, key in self._tag_keys(enumerate(need_key[1:]))),
            ):
                scores[key] = 0
        requested_tags = (
            {(0, city), (5, price)}
            | {(1, d) for d in districts.split(";")}
            | {(4, b) for b in bedrooms.split(";")}
        )
        for attributes, count in model.needs[demand_id]:
            scores["need", *attributes] += count
            requested_tags.add((2, attributes[2]))
        for index, key in self._tag_keys(requested_tags):
            scores[key] += POINTS["demand"][index]
        return True

    def serve(self, model: ReferenceModel, requests) -> "Profiles":
        for request in requests:
            user, day = request.user, request.day
            triggered = [self.search(request), self.view(model, request)]
            triggered += [
                self.compare_set(
                    model, user, like_source, model.likes[user, like_source]
                )
                for like_source in ("like", "marketing_like")
            ]
            triggered.append(self.demand(model, user, request.city))
            for source in ("visit", "link"):
                if day and (user, source, day.isoformat()) not in self.gates:
                    self.gates[user, source, day.isoformat()] = request.line_id
                    triggered.append(
                        self.compare_set(
                            model,
                            user,
                            source,
                            model.daily[user, source, day - timedelta(1)],
                        )
                    )
            if any(triggered):
                self.fired[user, request.city].append(request.line_id)
        return self

    def rebuild(self, model: ReferenceModel, requests) -> "Profiles":
        self.scores.clear()
        self.seen.clear()
        for request in requests:
            self.search(request)
            self.view(model, request)
        listing_history = defaultdict(set, model.likes)
        for (user, source, _), listing_ids in model.daily.items():
            listing_history[user, source] = listing_history[user, source] | listing_ids
        for (user, source), listing_ids in listing_history.items():
            self.compare_set(model, user, source, listing_ids)
        return self

    def night(self, user: str | None = None) -> "Profiles":
        for scores in [self.scores[user]] if user else self.scores.values():
            for key, score in scores.items():
                scores[key] = math.floor(score - score * 0.1)
        return self

    def replay(self, model: ReferenceModel) -> "Profiles":
        for log_day in sorted({line.log_day for line in model.lines}):
            self.serve(
                model,
                (request for request in model.requests if request.log_day == log_day),
            ).night()
        return self
