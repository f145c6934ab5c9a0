"""Keeping the production tables up to date with newly landed files, without building them anew.

Beside the four production tables the store keeps what their upkeep needs: the
ledger of loaded files, the frequencies of all product pairs, the descriptions
of all products, and the rejected records.  Every refresh writes new parts and
versions that nobody reads yet, and switches all of these tables to them in one
entry of the store's log.  So a refresh that stops anywhere leaves everything as
it was, and a rerun starts from there.

New lines are added to the clean table as a further part.  Days and months are
summed again only where new lines fall; pair frequencies change by what the
touched invoices gain.  Only the first refresh after a full build counts all
pairs.  A file counts as loaded by its content, so a copy is skipped whenever
and under whatever name it lands.

Files delivered by mistake can be withdrawn again.  The ledger tells which part
of the clean table holds a file's lines, so only such parts are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators import baskets, cleaning, quality, summaries
from tillwise.plans.incremental import pair_delta
from tillwise.sources.landed import parse_landed_files
from tillwise.sources.tables import (
    append_part,
    current_versions,
    new_version,
    read_parts,
    same_entry,
    switch_tables,
    table_scan,
    write_version,
)

PRODUCTION = "production"
LEDGER, PAIR_COUNTS, NAMES, REJECTED = "loaded_files", "pair_frequencies", "product_descriptions", "rejected_records"
STATE = [LEDGER, PAIR_COUNTS, NAMES, REJECTED]

#: What each table's total adds up.
TOTALS = {S.CLEAN_TABLE: S.TOTAL_AMOUNT, S.DAILY_TABLE: "DailySales", S.MONTHLY_TABLE: "MonthlySales", S.PAIRS_TABLE: "Frequency"}

_LEDGER = "file_name string, landed_at timestamp_ntz, digest string, loaded boolean, part string"


def table_totals(spark: SparkSession, store_root: str) -> DataFrame:
    """Of each production table its row count and the sum of its sales or frequencies (0 over nothing)."""
    rows = []
    for name, column in TOTALS.items():
        found = table_scan(spark, PRODUCTION, name, store_root).agg(F.count("*"), summaries.money_sum(F.col(column))).first()
        rows.append((name, found[0], found[1]))
    return spark.createDataFrame(rows, "table string, row_count bigint, total double")


def _digest():
    return F.concat(F.sha2("body", 256), F.lit("-"), F.octet_length("body"))


def _arrivals(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files not in the ledger yet, and whether each is to be loaded: the first of a content that isn't loaded."""
    fresh = files.select("file_name", "landed_at", _digest().alias("digest")).distinct()
    fresh = fresh.join(ledger.select("file_name", "digest"), ["file_name", "digest"], "left_anti")
    first = fresh.groupBy("digest").agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    first = first.join(ledger.where("loaded").select("digest").distinct(), "digest", "left_anti")
    is_first = F.struct("landed_at", "file_name").eqNullSafe(F.col("_first"))
    return fresh.join(first, "digest", "left").select("file_name", "landed_at", "digest", is_first.alias("loaded"))


def _updated(old: DataFrame, clean: DataFrame, new: DataFrame, keys: list[str], summary) -> DataFrame:
    """A summary with the periods of the ``new`` lines summed again over all of ``clean``; the others stay as they are.

    The periods are at most as many as the calendar has, so they are broadcast.
    """
    touched = F.broadcast(new.where(F.col(S.INVOICE_DATE).isNotNull()).select(*keys).distinct())
    return old.join(touched, keys, "left_anti").unionByName(summary(clean.join(touched, keys, "left_semi")))


def _switch_some(spark: SparkSession, store_root: str, changed: dict[str, str]) -> None:
    """Switch the ``changed`` tables, and name the others again as they are: all stay in one entry of the log."""
    names = [*S.PRODUCTION_TABLES, *STATE]
    switch_tables(spark, PRODUCTION, names, store_root, "", current_versions(spark, PRODUCTION, names, store_root) | changed)


def refresh_job(spark: SparkSession, files: DataFrame, store_root: str, k: int = 1000) -> DataFrame:
    """Add the landed ``files`` (file_name, landed_at, body) to the four production tables.

    Afterwards the tables hold what a full build over all raw lines and all
    different files would.  Files already loaded, and copies of others, are
    skipped; rejected records go to the table of rejected records with their
    file name and reason.  A malformed time on a kept record fails the job and
    changes nothing.  Returns each table's row count and total.
    """
    scan = lambda name: table_scan(spark, PRODUCTION, name, store_root)
    version = new_version()
    write = lambda name, df: write_version(spark, df, PRODUCTION, name, store_root, version)
    # A full build replaces the four production tables alone; what was kept for their upkeep is then out of date, and no file is loaded.
    current = same_entry(spark, PRODUCTION, [S.CLEAN_TABLE, *STATE], store_root)
    ledger = scan(LEDGER) if current else spark.createDataFrame([], _LEDGER)

    landed = _arrivals(files, ledger).withColumn("part", F.lit(version))
    arrivals = write(LEDGER, ledger.unionByName(landed, allowMissingColumns=True))
    known = ledger.where("loaded").select("digest")
    fresh = arrivals.where("loaded").join(known, "digest", "left_anti")
    if fresh.isEmpty() and current:
        if arrivals.count() > ledger.count():  # copies: remembered, as they stay when the first of them is withdrawn
            _switch_some(spark, store_root, {LEDGER: version})
        return table_totals(spark, store_root)
    own = files.withColumn("digest", _digest()).join(fresh, ["file_name", "digest"], "left_semi").dropDuplicates(["file_name", "digest"])

    raw = write("landed_records", parse_landed_files(own).select("file_name", *S.RAW_COLUMNS))
    rejected = quality.quarantine_rejected_lines(raw).select("file_name", *S.RAW_COLUMNS, "reason")
    old = scan(S.CLEAN_TABLE)
    new = write(S.CLEAN_TABLE, cleaning.clean_lines(raw.select(*S.RAW_COLUMNS)))
    clean = old.unionByName(new, allowMissingColumns=True)

    by_date = lambda df: df.withColumn(S.DATE, F.col(S.INVOICE_DATE).cast("date"))
    write(S.DAILY_TABLE, _updated(scan(S.DAILY_TABLE), by_date(clean), by_date(new), [S.DATE], summaries.daily_sales))
    write(S.MONTHLY_TABLE, _updated(scan(S.MONTHLY_TABLE), clean, new, [S.YEAR, S.MONTH], summaries.monthly_sales))

    if current:
        touched = baskets.line_counts(old.join(new.select(S.INVOICE).distinct(), S.INVOICE, "left_semi"))
        gained = pair_delta(touched, baskets.line_counts(new)).withColumnRenamed("d", "Frequency")
        pairs = scan(PAIR_COUNTS).unionByName(gained).groupBy("Product1", "Product2").agg(F.sum("Frequency").alias("Frequency"))
        names = scan(NAMES).unionByName(baskets.product_lookup(new)).distinct()
    else:  # all pairs have to be counted, so those of the new lines are counted with them
        pairs, names = baskets.pair_frequencies(clean), baskets.product_lookup(clean)
    write(S.PAIRS_TABLE, baskets.pair_report(write(PAIR_COUNTS, pairs), write(NAMES, names), k))
    write(REJECTED, rejected)

    parts = {S.CLEAN_TABLE: append_part(spark, PRODUCTION, S.CLEAN_TABLE, store_root, version)}
    if current:
        parts[REJECTED] = append_part(spark, PRODUCTION, REJECTED, store_root, version)
    switch_tables(spark, PRODUCTION, [*S.PRODUCTION_TABLES, *STATE], store_root, version, parts)
    return table_totals(spark, store_root)


def _leave(ledger: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger without ``files``, and those of them whose content was loaded.

    If a copy of such a file stays, the earliest one takes its place (``heir``).
    """
    names = files.select("file_name", "digest").distinct()
    left = ledger.join(names, ["file_name", "digest"], "left_anti")
    heirs = left.groupBy("digest").agg(F.min(F.struct("landed_at", "file_name")).alias("_heir"))
    leaving = ledger.where("loaded").join(names, ["file_name", "digest"], "left_semi").join(heirs, "digest", "left")
    taken_over = leaving.where("_heir is not null").select("digest", "_heir", F.col("part").alias("_part"))
    is_heir = F.struct("landed_at", "file_name").eqNullSafe(F.col("_heir"))
    left = left.join(taken_over, "digest", "left").select(
        "file_name", "landed_at", "digest", (F.col("loaded") | is_heir).alias("loaded"), F.coalesce("_part", "part").alias("part")
    )
    return left, leaving.select("file_name", "digest", "part", F.col("_heir.file_name").alias("heir"))


def withdraw_files_job(spark: SparkSession, files: DataFrame, store_root: str, k: int = 1000) -> DataFrame:
    """Take landed ``files`` (file_name, landed_at, body) back out of the four production tables.

    Afterwards the tables hold what they would if these files had never landed:
    equal lines from the raw table or from other files stay, and so does the
    content of a file of which a copy remains.  Their rejected records go too.
    Files that aren't loaded under this name with this content change nothing;
    a withdrawn file that lands again is loaded as new.  All tables change
    together.  Returns each table's row count and total.
    """
    if not same_entry(spark, PRODUCTION, [S.CLEAN_TABLE, *STATE], store_root):  # built anew since: no file is loaded
        return table_totals(spark, store_root)
    scan = lambda name: table_scan(spark, PRODUCTION, name, store_root)
    version = new_version()
    write = lambda name, df: write_version(spark, df, PRODUCTION, name, store_root, version)

    named = files.withColumn("digest", _digest()).dropDuplicates(["file_name", "digest"])
    ledger, leaving = _leave(scan(LEDGER), named)
    leaving = write("withdrawn_files", leaving)
    if leaving.isEmpty():
        if ledger.count() < scan(LEDGER).count():
            write(LEDGER, ledger)
            _switch_some(spark, store_root, {LEDGER: version})
        return table_totals(spark, store_root)

    own = named.select("file_name", "digest", "body").join(leaving.select("file_name", "digest", "heir"), ["file_name", "digest"])
    raw = write("withdrawn_records", parse_landed_files(own).select("file_name", "heir", *S.RAW_COLUMNS))
    columns = [*S.RAW_COLUMNS, "reason"]
    rejected = quality.quarantine_rejected_lines(raw)
    inherited = rejected.where("heir is not null").select(F.col("heir").alias("file_name"), *columns)
    write(REJECTED, scan(REJECTED).select("file_name", *columns).exceptAll(rejected.select("file_name", *columns)).unionByName(inherited))

    # The parts that hold the lines; a part that has since been merged with others isn't known any more.
    parts = current_versions(spark, PRODUCTION, [S.CLEAN_TABLE], store_root)[S.CLEAN_TABLE].split("+")
    homes = [r.part for r in leaving.where("heir is null").select("part").distinct().collect()]
    if not homes:
        write(LEDGER, ledger)
        _switch_some(spark, store_root, {LEDGER: version, REJECTED: version})
        return table_totals(spark, store_root)
    if not set(homes) <= set(parts):
        homes = parts
    moved = F.lit(True) if homes == parts else F.col("part").isin(homes)
    write(LEDGER, ledger.withColumn("part", F.when(moved, F.lit(version)).otherwise(F.col("part"))))

    gone = write("withdrawn_lines", cleaning.clean_lines(raw.where("heir is null").select(*S.RAW_COLUMNS)))
    held = read_parts(spark, PRODUCTION, S.CLEAN_TABLE, store_root, homes)
    write(S.CLEAN_TABLE, held.exceptAll(held.limit(0).unionByName(gone, allowMissingColumns=True)))
    parts = [*(part for part in parts if part not in homes), version]
    clean = read_parts(spark, PRODUCTION, S.CLEAN_TABLE, store_root, parts)

    by_date = lambda df: df.withColumn(S.DATE, F.col(S.INVOICE_DATE).cast("date"))
    write(S.DAILY_TABLE, _updated(scan(S.DAILY_TABLE), by_date(clean), by_date(gone), [S.DATE], summaries.daily_sales))
    write(S.MONTHLY_TABLE, _updated(scan(S.MONTHLY_TABLE), clean, gone, [S.YEAR, S.MONTH], summaries.monthly_sales))

    touched = baskets.line_counts(clean.join(gone.select(S.INVOICE).distinct(), S.INVOICE, "left_semi"))
    lost = pair_delta(touched, baskets.line_counts(gone)).select("Product1", "Product2", (-F.col("d")).alias("Frequency"))
    pairs = scan(PAIR_COUNTS).unionByName(lost).groupBy("Product1", "Product2").agg(F.sum("Frequency").alias("Frequency"))
    pairs = write(PAIR_COUNTS, pairs.where("Frequency > 0"))
    unused = baskets.product_lookup(gone).subtract(clean.select(S.STOCK_CODE, S.DESCRIPTION))
    names = write(NAMES, scan(NAMES).subtract(unused))
    write(S.PAIRS_TABLE, baskets.pair_report(pairs, names, k))

    switch_tables(spark, PRODUCTION, [*S.PRODUCTION_TABLES, *STATE], store_root, version, {S.CLEAN_TABLE: "+".join(parts)})
    return table_totals(spark, store_root)
