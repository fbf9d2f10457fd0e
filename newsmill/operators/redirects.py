"""Resolve the redirect chains in a crawl to their final URLs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmill.functions.messages import http_head, redirect_target
from newsmill.operators.records import RECORD_KEY, filter_responses_with_body
from newsmill.partitioning import look_up
from newsmill.workspace import checkpoint, save_intermediate

_NUM_SALTS = 256
_STEPS_PER_MATERIALIZATION = 4
_HOT_KEY_MIN_CHAINS = 1000


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Return ``url, outcome, final_url, hops`` for every URL whose latest capture is a redirect.

    The outcome is ``page`` if the final URL was captured, ``missing`` if it was not, or ``loop``
    for a cycle. Chains are resolved once per distinct target, however many URLs point to it. The
    join back to those URLs is salted to avoid skew on popular targets.
    """
    captures = _get_latest_captures(records)
    redirects = captures.filter(F.isnotnull("target"))
    redirects = redirects.withColumn("salt", F.pmod(F.hash("url"), F.lit(_NUM_SALTS)))
    targets = redirects.groupBy("target").agg(F.collect_set("salt").alias("salts"))
    chains = _resolve_chains(_init_chains(targets, captures)).withColumn(
        "salt", F.explode("salts")
    )
    is_resolved = F.isnotnull("outcome")
    return redirects.join(chains, ["target", "salt"]).select(
        "url",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(is_resolved, F.col("reached")).alias("final_url"),
        F.when(is_resolved, F.col("hops") + 1).cast("int").alias("hops"),
    )


def _get_latest_captures(records: DataFrame) -> DataFrame:
    """Return each ``url`` with the ``target`` of its latest capture (null if not a redirect)."""
    responses = filter_responses_with_body(records).withColumn(
        "head", http_head("content")
    )
    capture = F.struct(*RECORD_KEY, redirect_target("head").alias("target"))
    captures = responses.filter(F.col("url") != "").select(
        "url", capture.alias("capture")
    )
    return checkpoint(
        captures.groupBy("url").agg(F.max("capture")["target"].alias("target"))
    )


def _init_chains(targets: DataFrame, captures: DataFrame) -> DataFrame:
    """Start a chain per target with ``reached``, ``hops`` and ``outcome`` (null if unresolved)."""
    next_hops = captures.toDF("target", "next").withColumn("captured", F.lit(True))
    outcome = F.when(F.isnull("captured"), "missing").when(F.isnull("next"), "page")
    return targets.join(next_hops, "target", "left").select(
        *targets.columns,
        F.coalesce("next", "target").alias("reached"),
        F.isnotnull("next").cast("long").alias("hops"),
        outcome.alias("outcome"),
    )


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping until only loops remain unresolved.

    The number of joins is logarithmic in the length of the longest chain. Each step resolves at
    least one chain while any resolvable ones remain, so a step with no progress leaves only loops.
    """
    chains, prev_unresolved = checkpoint(chains), None
    for step in count(1):
        url_counts = chains.filter(F.isnull("outcome")).groupBy("reached").count()
        num_unresolved, max_per_url = url_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if num_unresolved in (None, prev_unresolved):
            return chains
        extended = _extend_chains(chains, salted=max_per_url > _HOT_KEY_MIN_CHAINS)
        chains = _truncate_lineage(extended, step)
        prev_unresolved = num_unresolved


def _extend_chains(chains: DataFrame, salted: bool) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its ``reached`` URL."""
    successors = chains.select(
        F.col("target").alias("reached"),
        F.struct("reached", "hops", "outcome").alias("rest"),
    )
    unresolved = chains.filter(F.isnull("outcome"))
    extended = (
        look_up(unresolved, successors, "reached")
        if salted
        else unresolved.join(successors, "reached")
    )
    hops = (F.col("hops") + F.col("rest.hops")).alias("hops")
    extended = extended.select("target", "salts", "rest.reached", hops, "rest.outcome")
    return chains.filter(F.isnotnull("outcome")).unionByName(extended)


def _truncate_lineage(chains: DataFrame, step: int) -> DataFrame:
    # A checkpoint inherits Spark's size estimate, which every self-join squares until planning
    # stalls. Periodically materializing to a table resets the estimate to the actual size.
    return (
        checkpoint(chains)
        if step % _STEPS_PER_MATERIALIZATION
        else save_intermediate(chains, "chains")
    )
