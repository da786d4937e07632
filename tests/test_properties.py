"""Properties: deduplication ignores partitioning and repeats; results do not depend on ANSI mode."""

from vidpulse.plans import gold, ingest, silver
from vidpulse.sources.tables import read_table


def _rows(df, cols=None):
    cols = cols or [c for c in df.columns if c != "ingested_at"]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_dedup_is_independent_of_partitioning_and_repeats(spark, data_dir):
    records = read_table(spark, f"{data_dir}/odd", "visitor_records")
    base = _rows(silver.fact_visitors(records))
    assert _rows(silver.fact_visitors(records.repartition(13, "batch_key"))) == base
    assert _rows(silver.fact_visitors(records.unionByName(records).repartition(5))) == base
    objects = read_table(spark, f"{data_dir}/odd", "stat_files")
    assert _rows(silver.fact_media(objects.repartition(7))) == _rows(silver.fact_media(objects.unionByName(objects)))


def test_results_do_not_depend_on_ansi_mode(spark, data_dir):
    folder = f"{data_dir}/odd"
    jobs = {
        "performance": lambda: gold.performance_from_raw(spark, folder),
        "audience": lambda: gold.audience_from_raw(spark, folder, "2027-01-01"),
        "changes": lambda: ingest.changed_polls(read_table(spark, folder, "curve_polls")),
        "history": lambda: silver.curve_history(read_table(spark, folder, "curve_files")),
    }
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = {}
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results[mode] = {name: _rows(job()) for name, job in jobs.items()}
        assert results["true"] == results["false"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
