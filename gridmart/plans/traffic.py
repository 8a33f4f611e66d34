"""Firewall counters: forwarding-chain captures into counter lines and rates.

A capture is the text listing of the ``FORWARD`` chain with exact counters.
Each capture row is parsed on its own with array functions (no shuffle, no
per-capture grouping), so exact repeated captures give repeated output rows
and a capture of any length is read whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.expressions import snapshot_label
from gridmart.operators.sequence import counter_delta, neighbour
from gridmart.sources.document_files import write_documents
from gridmart.sources.tables import read_table, spread

# Header lines start with this text; rule lines hold the accepting target.
CHAIN_HEADER = "Chain FORWARD"
RULE_MARK = "ACCEPT"
# Field positions (0-based, after trimming) in header and rule lines.
HEADER_PACKETS, HEADER_BYTES = 4, 6
RULE_PACKETS, RULE_BYTES, RULE_SOURCE, RULE_DESTINATION = 0, 1, 7, 8


def _fields(line: Column) -> Column:
    stripped = F.regexp_replace(line, r"(?U)^\s+|\s+$", "")
    return F.split(stripped, r"(?U)\s+")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _lines(capture: Column) -> Column:
    """The capture's lines as ``struct(no, text)``, numbered from 0."""
    parts = F.split(capture, "\n")
    return F.transform(parts, lambda text, i: F.struct(i.alias("no"), text.alias("text")))


def _is_header(text: Column) -> Column:
    return text.startswith(CHAIN_HEADER)


def _is_rule(text: Column) -> Column:
    return ~text.startswith(CHAIN_HEADER) & text.contains(RULE_MARK)


def _rules(capture: Column) -> Column:
    """Rule lines as structs of line number, counters and addresses."""
    def parse(x):
        f = _fields(x["text"])
        return F.struct(x["no"].alias("line_no"),
                        _field(f, RULE_PACKETS).try_cast("long").alias("packets"),
                        _field(f, RULE_BYTES).try_cast("long").alias("bytes"),
                        _field(f, RULE_SOURCE).alias("source"),
                        _field(f, RULE_DESTINATION).alias("destination"))
    return F.transform(F.filter(_lines(capture), lambda x: _is_rule(x["text"])), parse)


def with_chain_totals(captures: DataFrame) -> DataFrame:
    """Add ``packets``, ``bytes`` (from the last header line, 0 if none) and
    ``has_header``."""
    headers = F.filter(_lines(F.col("capture")), lambda x: _is_header(x["text"]))
    last = _fields(F.element_at(headers, -1)["text"])
    present = F.size(headers) > 0
    return (captures
            .withColumn("has_header", present)
            .withColumn("packets", F.when(present, _field(last, HEADER_PACKETS).try_cast("long"))
                        .otherwise(F.lit(0).cast("long")))
            .withColumn("bytes", F.when(present, _field(last, HEADER_BYTES).try_cast("long"))
                        .otherwise(F.lit(0).cast("long"))))


def counter_chain_totals(captures: DataFrame) -> DataFrame:
    """Chain packet and byte totals of every capture row."""
    return with_chain_totals(captures).select("host", "captured_at", "packets", "bytes", "has_header")


def counter_rules(captures: DataFrame) -> DataFrame:
    """One row per accepted rule line of every capture row."""
    return (captures.select("host", "captured_at", F.explode(_rules(F.col("capture"))).alias("r"))
            .select("host", "captured_at", F.col("r.line_no").cast("int").alias("line_no"),
                    "r.packets", "r.bytes", "r.source", "r.destination"))


def _pair_key(x) -> Column:
    return F.concat_ws(",", F.coalesce(x["source"], F.lit("")), F.coalesce(x["destination"], F.lit("")))


def latest_pairs(capture: Column) -> Column:
    """Per ``(source, destination)`` the last rule line, sorted by the text
    ``source,destination`` (binary order, which is code-point order).

    Sorting by pair and descending line number puts each pair's last line
    first; keeping the elements whose pair differs from their predecessor
    leaves one per pair.
    """
    keyed = F.transform(_rules(capture), lambda r: F.struct(
        _pair_key(r).alias("pair"), F.negative(r["line_no"]).alias("neg_line"),
        r["source"].alias("source"), r["destination"].alias("destination"),
        r["packets"].alias("packets"), r["bytes"].alias("bytes")))
    # As an element of an array the sorted lines are a variable, built once;
    # named in the filter directly, they would be built again for every line.
    return F.flatten(F.transform(F.array(F.array_sort(keyed)), lambda lines: F.filter(
        lines, lambda x, i: (i == 0) | (x["pair"] != F.get(lines, i - 1)["pair"]))))


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def traffic_counter_lines(captures: DataFrame) -> DataFrame:
    """One counter line per capture row: time label, chain totals, then per
    pair source, destination, packets and bytes, all comma-joined."""
    t = with_chain_totals(captures).withColumn("_pairs", latest_pairs(F.col("capture")))
    pair_fields = F.flatten(F.transform(F.col("_pairs"), lambda p: F.array(
        F.coalesce(p["source"], F.lit("")), F.coalesce(p["destination"], F.lit("")),
        _num(p["packets"]), _num(p["bytes"]))))
    head = F.array(snapshot_label(F.col("captured_at")), _num(F.col("packets")), _num(F.col("bytes")))
    return t.select("host", "captured_at", F.array_join(F.concat(head, pair_fields), ",").alias("line"))


def write_counter_files(captures: DataFrame, path: str) -> None:
    """Write the counter lines of each host and UTC day as one file,
    ``<host>_<yyyy-MM-dd>.csv``, in time order.  A host has a few hundred captures
    a day; repeated captures give one line."""
    lines = traffic_counter_lines(captures).distinct()
    days = lines.groupBy("host", F.to_date("captured_at").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("captured_at", "line"))).alias("lines"))
    name = F.concat(F.regexp_replace("host", r"[^A-Za-z0-9.-]", "-"), F.lit("_"), F.col("day").cast("string"), F.lit(".csv"))
    text = F.concat(F.array_join(F.transform("lines", lambda x: x["line"]), "\n"), F.lit("\n"))
    write_documents(days.select(name.alias("name"), text.alias("document")), path)


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, one row per consecutive pair of distinct capture times with
    reset-aware packet and byte growth per second (NULL within one second)."""
    per_time = df.groupBy(*keys, "captured_at").agg(F.max("packets").alias("packets"),
                                                     F.max("bytes").alias("bytes"))
    linked = neighbour(per_time, keys, ["captured_at"], F.to_date("captured_at"),
                       ["packets", "bytes"], "prev", "p")
    seconds = F.unix_seconds(F.col("captured_at")) - F.unix_seconds(F.col("p.captured_at"))
    return (linked.where(F.col("p").isNotNull())
            .select(*keys, F.col("captured_at").alias("to_at"), F.col("p.captured_at").alias("from_at"),
                    seconds.alias("seconds"),
                    counter_delta(F.col("packets"), F.col("p.packets")).alias("packets"),
                    counter_delta(F.col("bytes"), F.col("p.bytes")).alias("bytes"))
            .withColumn("packets_per_second", F.try_divide("packets", "seconds"))
            .withColumn("bytes_per_second", F.try_divide("bytes", "seconds")))


def traffic_rates(captures: DataFrame) -> DataFrame:
    """Per host, chain packets and bytes per second between consecutive captures."""
    totals = counter_chain_totals(captures).where(F.col("has_header"))
    return _rates(totals, ["host"])


def pair_traffic_rates(captures: DataFrame) -> DataFrame:
    """Per host and pair, packets and bytes per second between consecutive captures."""
    pairs = (captures.select("host", "captured_at", F.explode(latest_pairs(F.col("capture"))).alias("p"))
             .select("host", "captured_at", "p.source", "p.destination", "p.packets", "p.bytes"))
    return _rates(pairs, ["host", "source", "destination"])


def counter_captures_job_input(spark: SparkSession, root: str) -> DataFrame:
    """The capture rows, spread over the cluster: parsing a capture's text
    is the heavy step and is done row by row."""
    return spread(read_table(spark, root, "counter_captures"))


def counter_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_rules(counter_captures_job_input(spark, root))


def counter_chain_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_chain_totals(counter_captures_job_input(spark, root))


def traffic_counter_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return traffic_counter_lines(counter_captures_job_input(spark, root))


def traffic_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return traffic_rates(counter_captures_job_input(spark, root))


def pair_traffic_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_traffic_rates(counter_captures_job_input(spark, root))
