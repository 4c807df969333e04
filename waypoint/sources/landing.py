"""Landed JSON Lines: classifying lines, discovering fields, parsing with rescue, writing files.

Everything here works on a DataFrame of lines with a body column and a file
path column, which is what both a batch read and a streaming read of landed
text files give (`spark.read.text` / `readStream.text` plus
`_metadata.file_path`). Parsing happens once per line into a
`map<string, variant>`, so a field's JSON type survives into the rescue
payload while column values come out as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.contract import INGESTED_AT, PING_CONTRACT, RESCUE_COLUMN, SOURCE_FILE
from waypoint.functions.text import is_blank

# Strict JSON: no single quotes, no bare NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Kinds of landed line.
BLANK = "BLANK"
NOT_JSON = "NOT_JSON"
NOT_OBJECT = "NOT_OBJECT"
OBJECT = "OBJECT"

CORRUPT_RECORD = "_corrupt_record"
# Names that are never promoted to columns, because Bronze uses them itself.
RESERVED_NAMES = (RESCUE_COLUMN, INGESTED_AT, SOURCE_FILE)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_value(body: Column | str) -> Column:
    """True when the text is exactly one JSON value (object, array, string, number, literal).

    The text is parsed once as the only element of an array and once as the
    only field of an object. Truncated text, trailing junk and raw control
    characters fail both; a stray bracket or brace that closes one wrapping
    early breaks the other.
    """
    element = F.from_json(F.concat(F.lit("["), _c(body), F.lit("]")), "array<string>", JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"v":'), _c(body), F.lit("}")), "map<string,string>", JSON_OPTIONS)
    return F.coalesce((F.size(element) == 1) & (F.size(field) == 1), F.lit(False))


def field_map(body: Column | str) -> Column:
    """The line's top-level fields as `map<string, variant>`; NULL unless it is an object."""
    return F.from_json(_c(body), "map<string,variant>", JSON_OPTIONS)


def is_flat_object(body: Column | str) -> Column:
    """True when the text runs from its only opening brace to its only closing one, without brackets.

    A parser that reads such a text as an object has read all of it, so
    nothing can follow the value or end it early.
    """
    return _c(body).rlike(r"^\{[^\[\]{}]*\}\z")


def line_kind(body: Column | str, fields: Column | None = None, single: Column | None = None) -> Column:
    """BLANK, NOT_JSON, NOT_OBJECT or OBJECT."""
    b = _c(body)
    m = field_map(b) if fields is None else fields
    valid = is_single_json_value(b) if single is None else single
    return (
        F.when(b.isNull() | is_blank(b), F.lit(BLANK))
        .when(~valid, F.lit(NOT_JSON))
        .when(m.isNull(), F.lit(NOT_OBJECT))
        .otherwise(F.lit(OBJECT))
    )


# Columns holding a line's parse, added once by `with_parsed`.
FIELDS = "__fields"
SINGLE = "__single"


def with_parsed(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add the line's top-level fields and whether it is exactly one JSON value.

    Field discovery and parsing both need these; a persisted micro-batch that
    holds them parses each line only once for both. Lines already parsed are returned as they are.
    A flat object, as most lines are, is one JSON value if it has fields at all, so it is not parsed again to judge that.

    An object that repeats a name inside a nested value stays readable (the
    last one counts), which Spark allows only by a session setting.
    """
    if FIELDS in lines.columns and SINGLE in lines.columns:
        return lines
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = field_map(body)
    single = F.when(fields.isNotNull() & is_flat_object(body), F.lit(True)).otherwise(is_single_json_value(body))
    return lines.withColumns({FIELDS: fields, SINGLE: single})


def rejects(lines: DataFrame, body: str = "body") -> DataFrame:
    """Lines that cannot become a record: not blank, and not one JSON object, with the reason."""
    kind = line_kind(body, F.col(FIELDS), F.col(SINGLE))
    judged = with_parsed(lines, body).withColumn("reason", kind).drop(FIELDS, SINGLE)
    return judged.where(F.col("reason").isin(NOT_JSON, NOT_OBJECT))


def discover_fields(lines: DataFrame, body: str = "body", arrived_at: str = "arrived_at", path: str = "file_path") -> DataFrame:
    """Per top-level field name of object lines: first arrival, distinct files, lines holding it."""
    lines = with_parsed(lines, body)
    m = F.col(FIELDS)
    objects = lines.select(
        F.when(line_kind(body, m, F.col(SINGLE)) == OBJECT, m).alias("__m"),
        F.col(arrived_at).alias("__at"),
        F.col(path).alias("__path"),
    )
    names = objects.select(F.explode(F.array_distinct(F.map_keys("__m"))).alias("field_name"), "__at", "__path")
    return names.groupBy("field_name").agg(
        F.min("__at").alias("first_seen_at"),
        F.count_distinct("__path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )


def promote(fields: DataFrame, base: tuple[str, ...] = PING_CONTRACT.source_fields, stored: DataFrame | None = None) -> DataFrame:
    """Add `promoted`: whether a field name becomes (or already is) a Bronze column.

    The base fields are always columns. Any other name is a column unless it
    equals, apart from case, a base field, a reserved name, or a name seen
    before it (earlier first arrival; on equal times, the smaller name in
    code-point order). Names already stored keep their place, so the schema
    only grows. The field table has one row per distinct name, so the window
    here runs over names, not over lines.
    """
    candidates = fields.select("field_name", "first_seen_at", F.lit(1).alias("__rank0"))
    if stored is not None:
        # Stored names rank before anything new, whatever their arrival time.
        candidates = stored.select("field_name", "first_seen_at", F.lit(0).alias("__rank0")).unionByName(candidates)
    candidates = candidates.groupBy("field_name").agg(F.min("__rank0").alias("__rank0"), F.min("first_seen_at").alias("first_seen_at"))
    fixed = [n.lower() for n in (*base, *RESERVED_NAMES)]
    folded = F.lower("field_name")
    first = Window.partitionBy(folded).orderBy("__rank0", "first_seen_at", "field_name")
    ranked = candidates.withColumn("__first", F.row_number().over(first) == 1)
    decided = ranked.select(
        "field_name",
        (
            F.col("field_name").isin(*base)
            | (~folded.isin(*fixed) & F.col("__first"))
        ).alias("promoted"),
    )
    return fields.join(decided, "field_name", "left").select(*fields.columns, "promoted")


def bronze_columns(promoted_names: list[str], base: tuple[str, ...] = PING_CONTRACT.source_fields) -> list[str]:
    """Column order of Bronze source fields: the base fields, then the others by name."""
    extra = sorted(n for n in set(promoted_names) if n not in base)
    return [*base, *extra]


def _as_text(v: Column, body: Column, name: Column) -> Column:
    """A field's value as text.

    Numbers with an exponent or over 38 digits are parsed to a DOUBLE, which
    rounds them, so their digits come from the line: the first number written
    after the field's name that has the same rounded value.
    """
    text = v.cast("string")
    after_name = F.concat(F.lit(r'"\Q'), name, F.lit(r'\E"\s*:\s*(-?[0-9][0-9.]*(?:[eE][+-]?[0-9]+)?)'))
    same = F.filter(F.regexp_extract_all(body, after_name, F.lit(1)), lambda x: x.try_cast("double") == v.cast("double"))
    # A backslash in a name is spelled otherwise in the line, and would end the quoting.
    rounded = (F.schema_of_variant(v) == "DOUBLE") & ~name.contains("\\")
    return F.when(rounded, F.coalesce(F.get(same, F.lit(0)), text)).otherwise(text)


def _rescue_value(v: Column, text: Column) -> Column:
    # Nested values stay JSON; scalars are kept as JSON strings, as Bronze holds text.
    kind = F.schema_of_variant(v)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    as_string = F.variant_get(F.parse_json(F.to_json(F.struct(text.alias("v")))), "$.v", "variant")
    return F.when(nested, v).otherwise(as_string)


def parse_lines(
    lines: DataFrame,
    columns: list[str],
    body: str = "body",
    path: str = "file_path",
    ingested_at: Column | None = None,
) -> DataFrame:
    """Landed lines to Bronze rows: one row per non-blank line, copies kept.

    `columns` are the promoted field names; their values come out as text.
    Fields that fit no column go to `_rescued_data` as a JSON object (NULL
    when there are none). A line that is not one JSON object gives NULL
    fields and `{"_corrupt_record": line}`. `_ingested_at` is `ingested_at`
    (one instant per run) or the query's current time; `_source_file` is the
    file path.
    """
    lines = with_parsed(lines, body)
    staged = lines.where(F.col(body).isNotNull() & ~is_blank(body)).select(
        F.col(body).alias("__body"),
        F.col(path).alias(SOURCE_FILE),
        F.when(F.col(SINGLE), F.col(FIELDS)).alias("__m"),
    )
    known = F.array(*[F.lit(c) for c in columns])
    extra = F.map_filter("__m", lambda k, v: ~F.array_contains(known, k))
    rescue = lambda k, v: _rescue_value(v, _as_text(v, F.col("__body"), k))
    rescued_object = F.when(F.size(extra) > 0, F.to_json(F.transform_values(extra, rescue)))
    corrupt = F.to_json(F.create_map(F.lit(CORRUPT_RECORD), F.col("__body")))
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return staged.select(
        *[_as_text(F.col("__m")[c], F.col("__body"), F.lit(c)).alias(c) for c in columns],
        F.when(F.col("__m").isNull(), corrupt).otherwise(rescued_object).alias(RESCUE_COLUMN),
        stamp.cast("timestamp").alias(INGESTED_AT),
        SOURCE_FILE,
    )


def write_landing(records: DataFrame, folder: str) -> None:
    """Write records as JSON Lines files into `folder`, every field present, NULL as null.

    Files are added next to any already there; Spark names each written file
    uniquely, so no existing file changes.
    """
    records.write.mode("append").option("ignoreNullFields", "false").json(folder)


def read_landing(spark, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines files back with a fixed schema and the name of the file holding each line."""
    return spark.read.schema(schema).json(folder).withColumn("file_name", F.col("_metadata.file_name"))
