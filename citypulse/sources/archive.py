"""The sensor-record archive: JSON lines in year/month folders.

Each archived line is one sensor record: the marker's keys (without content
and image), one string per extracted field and ``requesttime``, the poll time.

Lines are parsed with ``from_json`` into a declared struct holding only the
keys a job needs (the record keys and the rule fields). Lines that aren't one
plain object of strings are parsed with the types of their values and with a
corrupt-record column for malformed text. The parse runs once per line and the rest of the
work is plain column expressions inside whole-stage code generation. Only
:func:`archive_records`, which must return every key, also parses the line
into a string map. Malformed lines are never dropped silently: they are
classified by :func:`archive_quarantine`.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.rules import RuleSet
from citypulse.functions.values import format_poll_time, poll_time
from citypulse.session import folders_open, path_exists, stored

RECORD_KEYS = ("title", "tags", "latitude", "longitude")
TIME_KEY = "requesttime"
CORRUPT = "_corrupt"

# Standard JSON only: no single quotes, NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Archive folder layout written by write_archive and read by read_archive.
# (the text source takes string columns only; the folder values are cast to int).
ARCHIVE_READ_SCHEMA = "value STRING"


RECORD_COLUMNS = ("request_time", *RECORD_KEYS, "fields", "extra")
COMPACTED = ("request_time timestamp, title string, tags string, latitude string, longitude string, fields map<string,string>,"
             " extra map<string,string>, file string, line string, reason string, quarantined boolean, day date")

# Parts over which the rows of one input split are dealt to find repeats; archived text is about ten times its stored size.
PARTS_PER_SPLIT = 8

# The rest of a JSON text up to its next number outside of strings, and that number.
BARE_NUMBER = r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def parse_once(*exprs: Column) -> list[Column]:
    """Evaluate expensive parse expressions exactly once per row.

    The parse runs inside a one-element ``inline`` (a Generate node): filters
    on the parsed value can then not be pushed below it, which would otherwise
    inline and re-run the JSON parse once per use in the filter.
    """
    return [F.inline(F.array(F.struct(*exprs)))]


def is_one_object(text: Column) -> Column:
    """Whether a text that starts with ``{`` and ends with ``}`` is one object, not several or one brace too many.

    Put between two keys of another object, one object leaves just these two.
    Text with a single ``}`` can't be anything else and isn't parsed again.
    """
    around = F.from_json(F.concat(F.lit('{"object":'), text, F.lit(',"end":1}')), "map<string,variant>", STRICT_JSON)
    one_brace = F.length(text) - F.length(F.replace(text, F.lit("}"))) == 1
    return one_brace | F.coalesce(F.size(around) == 2, F.lit(False))


def doc_schema(rules: RuleSet, numeric_fields: bool = True, fields: tuple[str, ...] = ()) -> T.StructType:
    """Declared struct of the keys the jobs read, ``fields`` among them; typed keys are variants."""
    keys = [T.StructField("title", T.StringType()), T.StructField("tags", T.VariantType()),
              T.StructField("latitude", T.StringType()), T.StructField("longitude", T.StringType()),
              T.StructField(TIME_KEY, T.VariantType())]
    names = set(fields) | ({f for _, f in rules.numeric_pairs()} if numeric_fields else set())
    keys += [T.StructField(n, T.VariantType()) for n in sorted(names - set(RECORD_KEYS) - {TIME_KEY})]
    return T.StructType(keys + [T.StructField(CORRUPT, T.StringType())])


def is_json_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def _is_plain(line: Column) -> Column:
    """Whether the line can only be one JSON object with strings as values, or no JSON at all.

    Plain searches for text tell it in far less time than a regular expression.
    Some objects of strings fail it; they are only read the longer way.
    """
    one_brace = F.octet_length(F.substring_index(line, "}", 1)) == F.octet_length(line) - 1
    bare_value = F.replace(line, F.lit('":"'), F.lit('"')).contains('":')
    spaced = reduce(or_, [line.contains(blank + ":") for blank in " \t\r\n"])
    return line.startswith('{"') & line.endswith('"}') & one_brace & ~bare_value & ~spaced


def _checked_texts(line: Column, schema: T.StructType, string_only: set[str]) -> Column:
    """The values of ``schema`` as text; the last one is null if, and only if, the line is one complete JSON object.

    Values of ``string_only`` keys count only as JSON strings. In a plain object
    all values are, so that it needs neither the types nor the other checks.
    """
    names = [name for name in schema.names if name != CORRUPT]
    options = dict(STRICT_JSON, columnNameOfCorruptRecord=CORRUPT)
    plain = F.from_json(line, T.StructType([T.StructField(name, T.StringType()) for name in schema.names]), options)

    def checked(j: Column) -> Column:
        texts = [(F.when(is_json_string(j[n]), j[n].cast("string")) if n in string_only else j[n].cast("string")).alias(n) for n in names]
        whole = j.isNotNull() & j[CORRUPT].isNull() & line.rlike(r"^\s*\{") & line.rlike(r"\}\s*$") & is_one_object(line)
        return F.struct(*texts, F.when(~F.coalesce(whole, F.lit(False)), F.lit("")).alias(CORRUPT))

    return F.when(_is_plain(line), plain).otherwise(F.transform(F.array(F.from_json(line, schema, options)), checked)[0])


def parse_lines(lines: DataFrame, rules: RuleSet, numeric_fields: bool = True,
                line_col: str = "line", fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_j`` (the parsed values as text), ``reason`` and ``request_time``.

    ``reason`` is null for a usable record, else the first failing check:
    ``empty`` (blank line), ``bad_json`` (not one complete JSON object),
    ``no_tags`` (tags missing or not a string), ``bad_time`` (requesttime
    missing or not a valid yyyy-MM-dd HH:mm:ss text).
    """
    line = F.col(line_col)
    schema = doc_schema(rules, numeric_fields, fields)
    string_only = {f.name for f in schema if f.dataType == T.VariantType()} - set(fields) | {"tags", TIME_KEY}
    parsed = lines.select("*", *parse_once(_checked_texts(line, schema, string_only).alias("_j")))
    timed = parsed.select("*", *parse_once(poll_time(F.col("_j")[TIME_KEY]).alias("request_time")))
    reason = (F.when(F.col("_j")[CORRUPT].isNotNull(), F.when(line.isNull() | line.rlike(r"^\s*$"), F.lit("empty")).otherwise(F.lit("bad_json")))
              .when(F.col("_j")["tags"].isNull(), F.lit("no_tags"))
              .when(F.col("request_time").isNull(), F.lit("bad_time")))
    return timed.select(*lines.columns, "_j", reason.alias("reason"), "request_time")


def _record_columns() -> list[Column]:
    j = F.col("_j")
    return [F.col("request_time"), j["title"].alias("title"), j["tags"].alias("tags"),
            j["latitude"].alias("latitude"), j["longitude"].alias("longitude")]


def archive_field_texts(lines: DataFrame, rules: RuleSet, keep: tuple[str, ...] = (),
                        usable_only: bool = True) -> DataFrame:
    """One row per numeric rule field of a usable record's tag that is present as a JSON string: the record's columns, ``field`` and ``text``.

    All fields are unpivoted alike and checked against the tag afterwards:
    with an array for each tag, the step would be too long to be compiled. Without
    ``usable_only`` each unusable line gives a row too, without a field.
    """
    parsed = parse_lines(lines, rules)
    if usable_only:
        parsed = parsed.where(F.col("reason").isNull())
    names = sorted({name for _, name in rules.numeric_pairs()} - {*RECORD_KEYS, TIME_KEY})
    entries = [F.struct(F.lit(name).alias("field"), F.col("_j")[name].alias("text")) for name in names]
    texts = F.array(*entries).cast("array<struct<field:string,text:string>>")
    if not usable_only:
        reject = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("text")))
        texts = F.when(F.col("reason").isNull(), texts).otherwise(reject)
    each = parsed.select(*keep, *_record_columns(), "reason", F.inline(texts))
    wanted = F.col("text").isNotNull() & F.array_contains(rules.numeric_field_names(F.col("tags")), F.col("field"))
    return each.where(wanted if usable_only else wanted | F.col("field").isNull())


def record_columns(lines: DataFrame, rules: RuleSet, fields: tuple[str, ...] = ()) -> DataFrame:
    """Usable records without maps: ``request_time, title, tags, latitude, longitude`` and a text column for each of ``fields``.

    Only these keys are parsed. A field is null where the line lacks it or the record's type has no rule for it.
    """
    parsed = parse_lines(lines, rules, numeric_fields=False, fields=fields).where(F.col("reason").isNull())
    texts = [F.when(F.col("_j")["tags"].isin(*[t for t in rules.tags if name in rules.fields_of(t)]), F.col("_j")[name]).alias(name) for name in fields]
    return parsed.select(*_record_columns(), *texts)


def _text_map(line: Column) -> Column:
    """All keys of a JSON object with their values as text, numbers as they are written.

    The JSON reader prints numbers anew (``2.50`` becomes ``2.5``), so a line that holds any is
    read once more with its numbers in quotes; objects and lists keep their first reading.
    """
    plain = F.from_json(line, "map<string,string>", STRICT_JSON)
    quoted = F.from_json(F.regexp_replace(line, BARE_NUMBER, '$1"$2"'), "map<string,string>", STRICT_JSON)
    as_written = F.transform_values(plain, lambda k, v: F.when(v.rlike(r"^[\[{]"), v).otherwise(quoted[k]))
    return F.when(line.rlike(r'"\s*:\s*-?[0-9]'), as_written).otherwise(plain)


def archive_records(lines: DataFrame, rules: RuleSet, keep: tuple[str, ...] = ("year", "month"), with_rejects: bool = False) -> DataFrame:
    """archive_scan: one typed record per usable archive line, repeats kept.

    ``fields`` holds the keys named as a field by a rule of the record's exact
    tag, ``extra`` every other key except ``requesttime``, all as text. With
    ``with_rejects`` unusable lines give rows too, with their ``reason`` and without a record.
    """
    parsed = parse_lines(lines, rules, numeric_fields=False)
    if with_rejects:
        keep = (*keep, "reason")
    else:
        parsed = parsed.where(F.col("reason").isNull())
    text_map = F.when(F.col("reason").isNull(), _text_map(F.col("line")))
    staged = parsed.select(*keep, *_record_columns(), *parse_once(text_map.alias("_m")))
    staged = staged.withColumn("_names", rules.field_names(F.col("tags")))
    fixed = F.array(*[F.lit(k) for k in RECORD_KEYS + (TIME_KEY,)])
    fields = F.map_filter("_m", lambda k, v: F.array_contains(F.col("_names"), k))
    extra = F.map_filter("_m", lambda k, v: ~F.array_contains(F.col("_names"), k) & ~F.array_contains(fixed, k))
    return staged.select("request_time", *RECORD_KEYS, fields.alias("fields"), extra.alias("extra"), *keep)


def archive_quarantine(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Archive lines that are not usable records, with the first failing check."""
    return (parse_lines(lines, rules, numeric_fields=False).where(F.col("reason").isNotNull())
            .select("file", "line", "reason"))


def archive_dedup(lines: DataFrame) -> DataFrame:
    """One copy of each archive row written twice (all columns equal).

    Rows are dealt out before they are compared, over more parts the larger the
    archive is, so that a task never holds more than a bounded part of the texts.
    """
    row = ["file", "line", "year", "month"]
    return lines.repartition(PARTS_PER_SPLIT * lines.rdd.getNumPartitions(), *row).dropDuplicates(row)


def compact_archive(lines: DataFrame, rules: RuleSet, path: str) -> None:
    """Turn the archive's many small files into one record table by poll day, in few large files.

    Rows written twice count once. All lines are parsed once and written in one
    go: records to ``quarantined=false/day=<poll day>``, so that a late record
    lies with its own day, and unreadable lines with their reason to
    ``quarantined=true``. Both together replace what ``path`` held before, so
    running again on the same archive gives the same table.
    """
    records = archive_records(archive_dedup(lines), rules, ("file", "line"), with_rejects=True)
    bad = F.col("reason").isNotNull()
    rows = records.select(*RECORD_COLUMNS, F.when(bad, F.col("file")).alias("file"), F.when(bad, F.col("line")).alias("line"), "reason",
                          bad.alias("quarantined"), F.when(~bad, F.to_date("request_time")).alias("day"))
    with folders_open(lines.sparkSession):
        rows.hint("rebalance", "quarantined", "day").write.mode("overwrite").partitionBy("quarantined", "day").parquet(path)


def _read_compacted(spark: SparkSession, path: str, quarantined: bool) -> DataFrame:
    return spark.read.schema(COMPACTED).parquet(path).where(F.col("quarantined") == quarantined)


def compacted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that ``compact_archive`` wrote; a filter on ``day`` reads only that day's files."""
    return _read_compacted(spark, path, False).select("day", *RECORD_COLUMNS)


def compacted_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The unreadable lines that ``compact_archive`` set aside, with the first failing check."""
    return _read_compacted(spark, path, True).select("file", "line", "reason")


def record_json(records: DataFrame) -> Column:
    """The archived JSON object of a record: marker keys, extra, fields, requesttime.

    Null marker keys are omitted; a field replaces an extra key of the same name.
    """
    fixed = F.array(*[F.lit(x) for x in RECORD_KEYS + (TIME_KEY,)])
    no_map = F.create_map().cast("map<string,string>")
    base = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(k) for k in RECORD_KEYS]),
                          F.array(*[F.col(k) for k in RECORD_KEYS])),
        lambda k, v: v.isNotNull())
    fields = F.map_filter(F.coalesce(F.col("fields"), no_map), lambda k, v: ~F.array_contains(fixed, k))
    extra = F.map_filter(F.coalesce(F.col("extra"), no_map),
                         lambda k, v: ~F.map_contains_key(fields, k) & ~F.array_contains(fixed, k))
    stamp = F.create_map(F.lit(TIME_KEY), format_poll_time(F.col("request_time")))
    return F.to_json(F.map_concat(base, extra, fields, stamp))


def _archive_rows(records: DataFrame) -> DataFrame:
    return records.select(F.year("request_time").alias("year"), F.month("request_time").alias("month"), record_json(records).alias("value"))


def write_archive(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records as JSON lines under ``year=/month=`` folders of their poll time."""
    _archive_rows(records).write.mode(mode).partitionBy("year", "month").text(path)


def complete_archive(added: DataFrame, others: DataFrame, path: str) -> None:
    """Append those lines of ``added`` records that the archive at ``path`` lacks; running again, or after a crash, adds nothing twice.

    A line has to be there once for each record that gives it. ``others`` are
    records archived before; they count only where they give the very same line.
    Just the months of added records are read.
    """
    line = ["year", "month", "value"]
    both = _archive_rows(added).withColumn("new", F.lit(1)).unionByName(_archive_rows(others).withColumn("new", F.lit(0)))
    wanted = stored(both.groupBy(*line).agg(F.count("*").alias("n"), F.max("new").alias("new")).where("new = 1").drop("new"), "wanted-lines")
    if path_exists(added.sparkSession, path):
        there = read_archive(added.sparkSession, path).withColumnRenamed("line", "value").join(wanted.select(*line), line, "left_semi")
        wanted = wanted.join(there.groupBy(*line).agg(F.count("*").alias("there")), line, "left").withColumn("n", F.col("n") - F.coalesce("there", F.lit(0)))
    missing = wanted.where("n > 0").select(*line, F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(*line)
    stored(missing, "missing-lines").write.mode("append").partitionBy("year", "month").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive folder by glob with partition discovery and a declared schema.

    Returns the archive_lines shape: ``file, line, year, month``.
    """
    df = spark.read.format("text").schema(ARCHIVE_READ_SCHEMA).option("basePath", path).option("lineSep", "\n").load(path)
    if "year" not in df.columns:  # an archive without any records has no folders
        df = df.withColumns({"year": F.lit(None), "month": F.lit(None)})
    return df.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                     F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
