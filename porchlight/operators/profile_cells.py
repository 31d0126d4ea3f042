"""Convert between the serving layer's JSON cells and the typed rows used by jobs.

Readers expect one row per cell. A cell that is not a complete JSON object is treated as empty.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.json_text import (
    collect_json_object,
    json_object,
    nested_objects,
    string_fields_schema,
)
from porchlight.functions.text import id_set, lookup, parse_unsigned_int
from porchlight.functions.times import (
    parse_date,
    parse_timestamp_ntz,
    format_timestamp_ntz,
)
from porchlight.operators.cells import CellName, to_cells, is_cell
from porchlight.operators.frames import (
    with_columns_evaluated_once,
    estimate_task_count,
    top_k_per_group,
)
from porchlight.operators.scoring import (
    PROFILE_KEY,
    TAG_NAME_EXPR,
    TAG_VALUE_EXPR,
    total,
)
from porchlight.rules import (
    BLANK_VALUES,
    CITY_DEMANDS_CELL,
    DEMAND_JSON_KEYS,
    SCORED_DAYS_CELLS,
    LAST_DEMAND_CELL,
    LIST_SEPARATORS,
    NEEDS_CELL,
    SEEN_CELLS,
    TAGS,
    TAGS_FAMILY,
)

# Only this many of a user's latest scored days go into a cell, to bound its size. The typed table keeps them all.
MAX_SCORED_DAYS_PER_CELL = 366

_DEMAND_JSON_KEYS = {
    "user_id": "userId",
    **DEMAND_JSON_KEYS,
    "updated_at": "updated_at",
}
_DEMAND_FIELDS = string_fields_schema(_DEMAND_JSON_KEYS.values())


def read_scores(cells: DataFrame) -> DataFrame:
    """Parse tag scores and need counts into profile rows. Invalid scores become 0, and duplicate needs are summed.

    A user has at most seven such cells. They are repartitioned by user before being exploded, so neither this
    aggregation nor later per-user steps need another shuffle.
    """
    is_needs = is_cell(NEEDS_CELL)
    is_tags = F.expr(f"col_family = '{TAGS_FAMILY}' AND qualifier IN {TAGS}")
    needs = F.when(
        is_needs, nested_objects("cell_value", string_fields_schema([*TAGS, "cnt"]))
    ).otherwise(F.array())
    tags = F.when(is_tags, F.map_entries(json_object("cell_value"))).otherwise(
        F.array()
    )
    score_cells = cells.filter(is_needs | is_tags)
    by_user = score_cells.repartition(estimate_task_count(score_cells), "row_key")
    entries = by_user.select(
        "row_key", "qualifier", F.inline(F.arrays_zip(needs, tags)).alias("need", "tag")
    )
    rows = entries.filter(
        f"need IS NOT NULL OR tag.key NOT IN {BLANK_VALUES}"
    ).selectExpr(
        "row_key AS user_id",
        "if(need IS NULL, 'tag', 'need') AS kind",
        *(
            f"if(qualifier = '{tag}', tag.key, coalesce(need.{tag}, '')) AS {tag}"
            for tag in TAGS
        ),
        "coalesce(need.cnt, tag.value) AS score",
    )
    return total(
        rows.withColumn("score", F.coalesce(parse_unsigned_int("score", 15), F.lit(0)))
    )


def write_scores(profile: DataFrame) -> DataFrame:
    """Serialize profile rows to canonical cells: entries in byte order, needs indexed from 0, leaf values as strings."""
    tag_fields = ", ".join(f"nullif({tag}, '') AS {tag}" for tag in TAGS)
    need_json = f"to_json(struct({tag_fields}, string(score) AS cnt), map('ignoreNullFields', 'true'))"
    tag_entry = f"trim(BOTH '{{}}' FROM to_json(map({TAG_VALUE_EXPR}, string(score))))"
    entries = profile.selectExpr(
        *PROFILE_KEY,
        f"if(kind = 'need', '{NEEDS_CELL[1]}', {TAG_NAME_EXPR}) AS qualifier",
        f"if(kind = 'need', {need_json}, {tag_entry}) AS text",
    )
    sorted_entries = F.expr(
        f"sort_array(collect_list(struct({', '.join(TAGS)}, text))).text AS members"
    )
    keyed_entries = """if(kind = 'need', transform(members, (need, i) -> concat('"', i, '":', need)), members)"""
    cell_name = (
        F.expr(f"if(kind = 'need', '{NEEDS_CELL[0]}', '{TAGS_FAMILY}')"),
        F.col("qualifier"),
    )
    grouped = entries.groupBy("user_id", "kind", "qualifier").agg(sorted_entries)
    return to_cells(
        grouped,
        "user_id",
        cell_name,
        F.expr(f"concat('{{', array_join({keyed_entries}, ','), '}}')"),
    )


def _select_cells_by_source(
    cells: DataFrame, cell_names: Mapping[str, CellName]
) -> DataFrame:
    """Select the named cells and parse them into ``(user_id, source, qualifier, members)``."""
    families, qualifiers = zip(*cell_names.values())
    source = lookup(
        "concat(col_family, ':', qualifier)",
        {":".join(cell): name for name, cell in cell_names.items()},
    )
    selected = cells.filter(
        F.col("col_family").isin(*families) & F.col("qualifier").isin(*qualifiers)
    )
    parsed = with_columns_evaluated_once(
        selected, source=source, members=json_object("cell_value")
    )
    return parsed.selectExpr("row_key AS user_id", "source", "qualifier", "members")


def _get_source_cell_name(cell_names: Mapping[str, CellName]) -> tuple[Column, Column]:
    family, qualifier = (
        lookup("source", {name: cell[i] for name, cell in cell_names.items()})
        for i in (0, 1)
    )
    return family, qualifier


def read_seen(cells: DataFrame) -> DataFrame:
    """Parse the already scored liked, visited and linked listings into ``(user_id, source, inventory_id)``."""
    id_lists = _select_cells_by_source(cells, SEEN_CELLS).withColumns(
        {
            "text": F.try_element_at("members", "qualifier"),
            "separator": lookup("source", LIST_SEPARATORS),
        }
    )
    separators = sorted(set(LIST_SEPARATORS.values()))
    ids = F.coalesce(
        *(F.when(F.col("separator") == sep, id_set("text", sep)) for sep in separators)
    )
    return id_lists.select("user_id", "source", F.explode(ids).alias("inventory_id"))


def write_seen(seen: DataFrame) -> DataFrame:
    """Serialize scored listings to the cells read by :func:`read_seen`."""
    id_lists = seen.groupBy("user_id", "source").agg(
        F.expr("sort_array(collect_list(inventory_id)) AS ids")
    )
    cell_name = _get_source_cell_name(SEEN_CELLS)
    delimited_ids = F.call_function(
        "concat_ws",
        lookup("source", LIST_SEPARATORS),
        F.expr("CAST(ids AS array<string>)"),
    )
    return to_cells(
        id_lists,
        "user_id",
        cell_name,
        F.to_json(F.create_map(cell_name[1], delimited_ids)),
    )


def read_gates(cells: DataFrame) -> DataFrame:
    """Parse the days already scored for visits and links into ``(user_id, source, event_day, line_id)``.

    Cells do not record which request triggered a day's scoring, so ``line_id`` is null.
    """
    keys_expr = "explode(array_distinct(map_keys(members))) AS name"
    days = (
        _select_cells_by_source(cells, SCORED_DAYS_CELLS)
        .selectExpr("*", keys_expr)
        .withColumn("event_day", parse_date("name"))
    )
    return days.filter("event_day IS NOT NULL").selectExpr(
        "user_id", "source", "event_day", "bigint(NULL) AS line_id"
    )


def write_gates(gates: DataFrame, days: int = MAX_SCORED_DAYS_PER_CELL) -> DataFrame:
    """Serialize the latest ``days`` scored days per user and source to the cells read by :func:`read_gates`."""
    latest = top_k_per_group(gates, ["user_id", "source"], [F.desc("event_day")], days)
    record = collect_json_object(
        F.expr("string(event_day)"), F.expr("named_struct('status', '1')")
    )
    records = latest.groupBy("user_id", "source").agg(record.alias("record"))
    return to_cells(
        records, "user_id", _get_source_cell_name(SCORED_DAYS_CELLS), F.col("record")
    )


def _to_demand_json(fields: Mapping[str, str]) -> Column:
    """Build a demand's JSON from one SQL expression per key. Values are cast to strings, and nulls become ``''``."""
    field_exprs = (
        f"coalesce(string({value}), '') AS {key}" for key, value in fields.items()
    )
    return F.expr(f"to_json(struct({', '.join(field_exprs)}))")


def read_city_demands(cells: DataFrame) -> DataFrame:
    """Parse the last scored demand per user and city into its ``updated_at`` and canonical JSON ``entry``.

    Both are null when the city's value is not a JSON object.
    """
    city_ids = F.map_keys(json_object("cell_value"))
    forms = nested_objects("cell_value", _DEMAND_FIELDS)
    parsed = cells.filter(is_cell(CITY_DEMANDS_CELL)).select(
        "row_key", city_ids.alias("city_id"), forms.alias("form")
    )
    exploded = parsed.selectExpr(
        "row_key AS user_id", "posexplode(arrays_zip(city_id, form))"
    )
    entries = exploded.groupBy("user_id", "col.city_id").agg(
        F.expr("max_by(col.form, pos) AS form")
    )
    entry = _to_demand_json({key: f"form.{key}" for key in _DEMAND_JSON_KEYS.values()})
    updated_at = parse_timestamp_ntz("form.updated_at").alias("updated_at")
    return entries.select(
        "user_id",
        "city_id",
        updated_at,
        F.when(F.col("form").isNotNull(), entry).alias("entry"),
    )


def to_city_demands(forms: DataFrame) -> DataFrame:
    """Convert saved search forms to the output schema of :func:`read_city_demands`."""
    entry = _to_demand_json(
        {key: name for name, key in _DEMAND_JSON_KEYS.items()}
        | {"updated_at": "_written"}
    )
    entries = forms.withColumn(
        "_written", format_timestamp_ntz("updated_at")
    ).withColumn("entry", entry)
    return entries.selectExpr(
        "string(user_id) AS user_id",
        "string(city_id) AS city_id",
        "updated_at",
        "entry",
    )


def write_city_demands(saved: DataFrame) -> DataFrame:
    """Serialize demands to the cells read by :func:`read_city_demands`, with cities in byte order."""
    entry_expr = (
        "concat(trim(BOTH '[]' FROM to_json(array(city_id))), ':', entry) AS text"
    )
    sorted_entries = F.expr(
        f"sort_array(collect_list(struct(city_id, {entry_expr}))).text AS members"
    )
    forms = saved.filter("entry IS NOT NULL").groupBy("user_id").agg(sorted_entries)
    return to_cells(
        forms,
        "user_id",
        CITY_DEMANDS_CELL,
        F.expr("concat('{', array_join(members, ','), '}')"),
    )


def read_last_demands(cells: DataFrame) -> DataFrame:
    """Parse each user's last scored demand, as recorded by the city-agnostic scoring."""
    forms = with_columns_evaluated_once(
        cells.filter(is_cell(LAST_DEMAND_CELL)),
        form=json_object("cell_value", _DEMAND_FIELDS),
    )
    field_exprs = (
        f"coalesce(form.{key}, '') AS {name}" for name, key in DEMAND_JSON_KEYS.items()
    )
    valid_forms = forms.filter("form IS NOT NULL").withColumn(
        "updated_at", parse_timestamp_ntz("form.updated_at")
    )
    return valid_forms.selectExpr("row_key AS user_id", *field_exprs, "updated_at")


def write_last_demands(saved: DataFrame) -> DataFrame:
    """Serialize demands to the cells read by :func:`read_last_demands`."""
    entry = _to_demand_json(
        {key: name for name, key in _DEMAND_JSON_KEYS.items() if name != "updated_at"}
    )
    return to_cells(saved, "user_id", LAST_DEMAND_CELL, entry)
