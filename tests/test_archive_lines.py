"""Archive lines: each failing check names its reason; usable lines become records and readings."""

from citypulse.functions.rules import Rule, RuleSet
from citypulse.operators.readings import archive_readings, flatten_measures, sample_records
from citypulse.sources.archive import PARTS_PER_SPLIT, archive_dedup, archive_quarantine, archive_records, parse_lines
from citypulse.sources.tables import ARCHIVE_LINES

RULES = RuleSet([Rule("noise", "noise", "Noise: ", True), Rule("noise", "battery-level", "Battery level: ", False),
                 Rule("PARKING", "parking", None, True)])

# Made-up archive lines, one per case.
LINES = [
    ("", "empty"),
    ("   \t", "empty"),
    ('{"title":"1","tags":"noise","noise":"5', "bad_json"),
    ('{"title":"1","tags":"noise","requesttime":"2026-03-16 00:00:00"} x', "bad_json"),
    ("[1, 2]", "bad_json"),
    ('{"title":"1","tags":3,"requesttime":"2026-03-16 00:00:00"}', "no_tags"),
    ('{"title":"1","requesttime":"2026-03-16 00:00:00"}', "no_tags"),
    ('{"title":"1","tags":"noise"}', "bad_time"),
    ('{"title":"1","tags":"noise","requesttime":"2026-03-16T00:00:00"}', "bad_time"),
    ('{"title":"1","tags":"noise","requesttime":20260316}', "bad_time"),
    ('{"title":"1","tags":"noise","latitude":"47.41000","floor":2,"noise":"50 dB","battery-level":"7 %",'
     '"requesttime":"2026-03-16 00:07:00"}', None),
    ('{"title":"2","tags":"noise","noise":51,"requesttime":"2026-03-16 00:07:00"}', None),
    ('{"title":"3","tags":"PARKING","parking":"parking_off","requesttime":"2026-03-16 00:07:00"}', None),
    ('{"title":"4","tags":"unknown","noise":"52","requesttime":"2026-03-16 00:07:00"}', None),
]


def lines_df(spark):
    return spark.createDataFrame([("f", line, 2026, 3) for line, _ in LINES], ARCHIVE_LINES)


def test_reasons(spark):
    got = sorted((r.line, r.reason) for r in archive_quarantine(lines_df(spark), RULES).collect())
    assert got == sorted((line, reason) for line, reason in LINES if reason)


def test_records_and_readings(spark):
    recs = {r.title: r for r in archive_records(lines_df(spark), RULES).collect()}
    assert set(recs) == {"1", "2", "3", "4"}
    assert recs["1"].fields == {"noise": "50 dB", "battery-level": "7 %"}
    assert recs["1"].extra == {"floor": "2"} and recs["1"].latitude == "47.41000" and recs["1"].longitude is None
    assert recs["2"].fields == {"noise": "51"}
    assert recs["4"].fields == {} and recs["4"].extra == {"noise": "52"}
    fast = sorted((r.measure, r.value) for r in archive_readings(lines_df(spark), RULES).collect())
    assert fast == [("noise", 50.0), ("parking", 0.0)]
    texts_only = archive_records(lines_df(spark), RULES).where("title <> '2'")
    assert sorted((r.measure, r.value) for r in flatten_measures(texts_only, RULES).collect()) == fast


def test_sampled_lines_count_only_text_values(spark):
    everything = sample_records(lines_df(spark), 1.0, with_replacement=False)
    assert sorted((r.measure, r.value) for r in archive_readings(everything, RULES).collect()) == [("noise", 50.0), ("parking", 0.0)]


def test_rejected_lines_beside_readings(spark):
    rows = archive_readings(lines_df(spark), RULES, with_rejects=True).collect()
    assert sorted(r.reason for r in rows if r.reason) == sorted(reason for _, reason in LINES if reason)
    assert sorted((r.measure, r.value) for r in rows if not r.reason) == [("noise", 50.0), ("parking", 0.0)]


def test_plain_lines_read_like_spaced_ones(spark):
    spaced = spark.createDataFrame([("f", line.replace('","', '" , "'), 2026, 3) for line, _ in LINES], ARCHIVE_LINES)
    def read(lines):
        return sorted(str((r._j, r.reason, r.request_time)) for r in parse_lines(lines, RULES).collect())
    assert read(spaced) == read(lines_df(spark))


def test_repeats_are_sought_in_more_parts_of_a_larger_archive(spark):
    for splits in (1, 3):
        lines = lines_df(spark).union(lines_df(spark)).repartition(splits)
        found = archive_dedup(lines)
        assert found.rdd.getNumPartitions() == PARTS_PER_SPLIT * splits
        assert sorted(r.line for r in found.collect()) == sorted({line for line, _ in LINES})


def test_only_reading_json_takes_a_step_that_spark_does_not_compile(spark, capsys):
    archive_readings(lines_df(spark), RULES).explain("simple")
    assert sum("lambda" in line for line in capsys.readouterr().out.splitlines()) == 1


def test_objects_of_strings_are_told_from_others(spark):
    """Made-up lines that look like objects of strings, with a value or text that isn't one."""
    end = '"tags":"noise","requesttime":"2026-03-16 00:07:00"}'
    cases = {'{":":5,"noise":"50",' + end: 50.0, '{"noise" :51,' + end: None, '{"noise":52,' + end: None, '{"noise":":","floor":5,' + end: None,
             '{"noise":"53","a":"}",' + end: 53.0, '{"noise":"54",' + end + '"}': None, '{"noise":"55" "a":"b",' + end: None, '{"noise":"5\\u0036",' + end: 56.0}
    lines = spark.createDataFrame([(str(n), line, 2026, 3) for n, line in enumerate(cases)], ARCHIVE_LINES)
    found = {r.file: r.value for r in archive_readings(lines, RULES, keep=("file",)).collect()}
    assert found == {str(n): value for n, value in enumerate(cases.values()) if value is not None}
