"""A landing folder loaded as its files arrive: each file once, every line accounted for.

Each micro-batch writes its rows into ``_batch=<id>`` folders under ``out_dir`` and overwrites them when it is
replayed, so a stop at any moment neither loses nor repeats a file:

* ``lines``: every line parsed once, with its values or the reason why it is rejected;
* ``files``: per file its kind and how many lines it has;
* ``scan``, ``point``, ``motion``: the accepted rows of each kind;
* ``pairs``: per completed pair of motion files how many lines were accepted;
* ``quarantine``: rejected lines.

The two files of a motion pair may arrive in different batches.  The first one waits in ``lines`` until the batch
that brings the second joins them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.ingest import DETECTION_FIELDS, MOTION_X, MOTION_Y, POINT_FIELDS
from meridian.sources.landed import checked_numbers, clean_line, file_lines, numbered_lines

FILES = "file_name string, kind string, side string, pair string, lines bigint, accepted bigint, _batch int"
PAIRS = "x_file string, y_file string, accepted bigint, _batch int"


def _sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches have written; no rows before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _described(lines: DataFrame) -> DataFrame:
    """Lines of the known kinds of file, with ``kind`` and, for motion files, ``side`` and ``pair``."""
    name = F.col("file_name")
    side = F.when(name.rlike(MOTION_X), "x").when(name.rlike(MOTION_Y), "y")
    x_pair, y_pair = (F.concat_ws(" ", F.regexp_extract(name, pattern, 1), F.regexp_extract(name, pattern, 2))
                      for pattern in (MOTION_X, MOTION_Y))
    kind = (F.when(name.contains("/scans/") & name.endswith(".dat"), "scan")
            .when(name.contains("/cloud/") & name.endswith(".dat"), "point").when(side.isNotNull(), "motion"))
    return lines.withColumns({"kind": kind, "side": side, "pair": F.when(side == "x", x_pair).when(side == "y", y_pair)}).filter("kind IS NOT NULL")


def _checked(lines: DataFrame) -> DataFrame:
    """Every line's values or the reason for its rejection; the headers of motion files have neither."""
    is_motion = F.col("kind") == "motion"
    lines = lines.withColumn("clean", clean_line(F.col("line"), strip_bom=is_motion & (F.col("line_no") == 1)))
    headers = (lines.filter(is_motion & (F.col("line_no") == 1))
               .select("file_name", F.size(F.split("clean", ",", -1)).alias("width")))
    found = (F.when(F.col("kind") == "scan", checked_numbers(F.col("clean"), " ", len(DETECTION_FIELDS)))
             .when(F.col("kind") == "point", checked_numbers(F.col("clean"), ",", len(POINT_FIELDS)))
             .when(F.col("line_no") > 1, checked_numbers(F.col("clean"), ",", F.col("width"))))
    return (lines.join(headers, "file_name", "left").withColumn("found", found)
            .select("kind", "side", "pair", "file_name", "line_no", "line", "found.values", "found.reason"))


def _completed_pairs(files: DataFrame, batch_id: int) -> DataFrame:
    """Motion pairs whose second file came with this batch."""
    motion = files.filter("kind = 'motion'")
    x, y = (motion.filter(F.col("side") == side).select(
        "pair", F.col("file_name").alias(f"{side}_file"), F.col("lines").alias(f"{side}_lines"),
        F.col("_batch").alias(f"{side}_batch")) for side in "xy")
    return x.join(y, "pair").filter(F.greatest("x_batch", "y_batch") == batch_id)


def _load(out: str) -> Callable[[DataFrame, int], None]:
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(rows: DataFrame, sink: str) -> None:
            rows.write.mode("overwrite").parquet(f"{out}/{sink}/_batch={batch_id}")

        write(_checked(_described(numbered_lines(batch))), "lines")
        lines = spark.read.parquet(f"{out}/lines").filter(F.col("_batch") == batch_id)
        good = F.col("reason").isNull()
        for kind, names in (("scan", DETECTION_FIELDS), ("point", POINT_FIELDS)):
            write(lines.filter((F.col("kind") == kind) & good).select(
                "file_name", "line_no", *[F.element_at("values", i + 1).alias(n) for i, n in enumerate(names)]), kind)
        write(lines.groupBy("file_name", "kind", "side", "pair").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(good & (F.col("kind") != "motion")).alias("accepted")), "files")

        pairs = _completed_pairs(_sink(spark, f"{out}/files", FILES).filter(F.col("_batch") <= batch_id), batch_id)
        equal = pairs.filter("x_lines = y_lines")
        # only the batches that brought one of these files are read
        batches = [r[0] for r in pairs.select(F.explode(F.array("x_batch", "y_batch"))).distinct().collect()]
        waiting = spark.read.parquet(f"{out}/lines").filter(F.col("_batch").isin(batches) & (F.col("line_no") > 1))

        def side(name: str, chosen: DataFrame) -> DataFrame:
            return waiting.join(chosen.select(F.col(f"{name}_file").alias("file_name"), "x_file", "y_file"), "file_name")

        both = (side("x", equal).select("x_file", "y_file", "line_no", F.col("values").alias("features"),
                                        F.col("line").alias("x_line"), F.col("reason").alias("x_reason"))
                .join(side("y", equal).select("x_file", "line_no", F.col("values").alias("targets"),
                                              F.col("line").alias("y_line"), F.col("reason").alias("y_reason")),
                      ["x_file", "line_no"]))
        fits = F.col("x_reason").isNull() & F.col("y_reason").isNull()
        write(both.filter(fits).select("x_file", (F.col("line_no") - 1).alias("position"), "features", "targets"), "motion")
        write(equal.select("x_file", "y_file").join(
            both.groupBy("x_file").agg(F.count_if(fits).alias("accepted")), "x_file", "left")
            .select("x_file", "y_file", F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted")), "pairs")

        partner = F.lit("the line it belongs to is rejected")
        refused = both.filter(~fits).select(F.explode(F.array(*[F.struct(
            F.col(f"{s}_file").alias("file_name"), "line_no", F.col(f"{s}_line").alias("line"),
            F.coalesce(f"{s}_reason", partner).alias("reason")) for s in "xy"])).alias("_r")).select("_r.*")
        unequal = pairs.filter("x_lines <> y_lines")
        apart = [side(s, unequal).select("file_name", "line_no", "line", F.lit("line counts differ").alias("reason"))
                 for s in "xy"]
        write(lines.filter(~good & (F.col("kind") != "motion")).select("file_name", "line_no", "line", "reason")
              .union(refused).union(apart[0]).union(apart[1]), "quarantine")

    return load


def load_landing_folder(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                        name: Callable[[Column], Column] = lambda path: path) -> DataFrame:
    """Load the files that have arrived in ``folder`` since the last call with this ``out_dir``.

    Returns one row for every file loaded so far: ``file_name``, ``kind`` ('scan', 'point' or 'motion'), ``lines``,
    ``accepted`` and ``rejected``.  A motion file without partner, or with one of another length, has no accepted
    line; the header counts as neither.  ``name`` gives a file's name from its path; its folder and ending tell its kind.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = file_lines(reader.text(folder)).withColumn("file_name", name(F.col("file_name")))
    query = (stream.writeStream.foreachBatch(_load(out_dir)).option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loaded_files(spark, out_dir)


def loaded_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The account of ``load_landing_folder`` as of the last finished batch."""
    pairs = _sink(spark, f"{out_dir}/pairs", PAIRS).select(
        F.explode(F.array("x_file", "y_file")).alias("file_name"), F.col("accepted").alias("_paired"))
    accepted = F.when(F.col("kind") == "motion", F.coalesce("_paired", F.lit(0))).otherwise(F.col("accepted"))
    header = F.when(F.col("kind") == "motion", 1).otherwise(0)
    return (_sink(spark, f"{out_dir}/files", FILES).join(pairs, "file_name", "left")
            .select("file_name", "kind", "lines", accepted.cast("bigint").alias("accepted"),
                    (F.col("lines") - accepted - header).cast("bigint").alias("rejected")))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines with ``file_name``, ``line_no``, ``line`` and ``reason``, those of motion files that still wait
    for their partner included."""
    refused = _sink(spark, f"{out_dir}/quarantine", "file_name string, line_no bigint, line string, reason string")
    files = _sink(spark, f"{out_dir}/files", FILES).filter("kind = 'motion'")
    alone = files.join(files.groupBy("pair").agg(F.count_distinct("side").alias("_sides")).filter("_sides < 2"), "pair")
    lines = _sink(spark, f"{out_dir}/lines", "file_name string, line_no bigint, line string")
    return refused.select("file_name", "line_no", "line", "reason").union(
        lines.filter("line_no > 1").join(alone.select("file_name"), "file_name", "left_semi")
        .select("file_name", "line_no", "line", F.lit("missing partner file")))
