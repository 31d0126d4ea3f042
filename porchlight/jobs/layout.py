"""Definitions of the tables that jobs persist in their stores."""

from porchlight.operators.cells import CELL_KEY
from porchlight.operators.listings import INDEX_SCHEMA
from porchlight.operators.messages import MESSAGE_SCHEMA
from porchlight.operators.scoring import PROFILE_KEY
from porchlight.operators.seen import SEEN_KEY
from porchlight.rules import DEMAND_JSON_KEYS
from porchlight.sources.store import Table
from porchlight.sources.tables import SCHEMAS


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


# Serving tables read by the app: timestamped profile cells and the lists published by the neighbour jobs.
CELLS = Table("cells", SCHEMAS["profile_cells"], CELL_KEY, "row_key")
SERVING = Table("serving", _string_columns_ddl(*CELL_KEY, "cell_value"), CELL_KEY)

# Profile store: scores and the state that tracks what has already been scored.
SCORES = Table(
    "scores",
    f"{_string_columns_ddl(*PROFILE_KEY)}, score bigint",
    tuple(PROFILE_KEY),
    "user_id",
)
SEEN = Table(
    "seen",
    "user_id string, source string, inventory_id bigint",
    tuple(SEEN_KEY),
    "user_id",
)
CITY_DEMANDS = Table(
    "city_demands",
    "user_id string, city_id string, updated_at timestamp_ntz, entry string",
    ("user_id", "city_id"),
    "user_id",
)
LAST_DEMANDS = Table(
    "last_demands",
    f"{_string_columns_ddl('user_id', *DEMAND_JSON_KEYS)}, updated_at timestamp_ntz",
    ("user_id",),
    "user_id",
)
SCORED_LINES = Table(
    "scored_lines", "first_id bigint, last_id bigint, searches boolean, views boolean"
)
GATES = Table(
    "gates",
    "user_id string, source string, event_day date, line_id bigint",
    found_by="user_id",
)
CHANGED_USERS = Table(
    "changed_users",
    "version bigint, user_id string, city_id string, n_requests bigint, first_line_id bigint, last_line_id bigint",
)
DECAYED_USERS = Table(
    "decayed_users", "row_key string, night date", ("row_key",), "row_key"
)

# Listing index: one table per listing type, so each can be rebuilt independently.
OWN_INDEX = Table("own_listings", INDEX_SCHEMA, ("inventory_id",), "inventory_id")
MARKETING_INDEX = Table(
    "marketing_listings", INDEX_SCHEMA, ("inventory_id",), "inventory_id"
)
EXTRACTED_LISTINGS = Table(
    "extracted_listings",
    "inventory_id bigint, is_marketing int, city_id bigint, price bigint, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    ("inventory_id", "is_marketing"),
)

# Log ingestion: raw lines, the number of lines processed per daily file, and quarantined lines.
RAW_LOG = Table("raw_log", "line_id bigint, log_day date, line_no bigint, line string")
FILE_LENGTHS = Table("file_lengths", "log_day date, n_lines bigint", ("log_day",))
QUARANTINE = Table(
    "quarantine",
    "line_id bigint, log_day date, outcome string, line string",
    ("line_id",),
)

# Log file reader state: ingested files, the last version read at each path, and tail offsets.
LOG_FILES = Table(
    "log_files",
    "log_day date, file_no bigint, n_lines bigint, digest bigint, lines_before bigint, file_name string",
)
FILE_VERSIONS = Table(
    "file_versions",
    "file string, n_bytes bigint, modified_ms bigint, n_lines bigint, digest bigint, head_digest bigint",
    ("file",),
)
FILE_POSITIONS = Table("file_positions", "log_day date, n_bytes bigint, n_lines bigint")

# Topic consumer state: ingested lines, received messages and offsets, dead letters, and incomplete message batches.
RELAYED_LOG = Table(
    "relayed_log",
    "log_day date, file_no bigint, line_no bigint, line string, line_id bigint",
    of_log_lines=True,
)
RECEIVED_MESSAGES = Table(
    "received_messages", "first_line_id bigint, digest bigint", found_by="first_line_id"
)
RECEIVED_OFFSETS = Table(
    "received_offsets", "topic string, partition int, first_id bigint, last_id bigint"
)
UNREADABLE_MESSAGES = Table(
    "unreadable",
    "partition int, offset bigint, reason string, key binary, value binary",
)
WAITING_MESSAGES = Table("waiting_messages", MESSAGE_SCHEMA)

# Incremental co-occurrence: who has viewed what, and the upper triangle (member < other) of each matrix.
MEMBERSHIPS = Table(
    "memberships", _string_columns_ddl("feed", "basket", "member"), found_by="basket"
)
PAIRS = Table(
    "pairs",
    f"{_string_columns_ddl('feed', 'member', 'other')}, shared bigint",
    ("feed", "member", "other"),
    "member",
)

# Matrix factorisation model and the outputs that later runs derive from it.
FACTORS = Table(
    "factors", "side string, id bigint, n_ratings bigint, features array<float>"
)
PREDICTIONS = Table("predictions", "user_id bigint, item_id bigint, prediction double")
SUGGESTIONS = Table(
    "suggestions", "user_id bigint, rank int, item_id bigint, score double"
)
TUNING_REPORT = Table(
    "tuning_report",
    "candidate int, n_factors int, regularisation double, training_rmse double, rmse double, baseline_rmse double, "
    "n_unscored bigint, is_best boolean",
)
HELD_OUT_PREDICTIONS = Table(
    "held_out_predictions",
    "candidate int, user_id bigint, item_id bigint, rating double, prediction double",
)

# Tag-based recommendations: the best-matching listings per user and city.
TAG_SUGGESTIONS = Table(
    "tag_suggestions",
    "user_id string, city string, rank int, inventory_id bigint, is_marketing int, score bigint",
)

ALL_TABLES = tuple(
    value for value in tuple(globals().values()) if isinstance(value, Table)
)
