"""First-accepted-wins resolution of unique values claimed by a batch of ordered requests.

A request claims one or more unique values (a username, an e-mail). It loses
if an *earlier accepted* request of a different owner claims an equal value;
a rejected request claims nothing. That is a sequential rule, resolved here in
rounds of ordinary aggregates and joins instead of a loop over rows:

* a request is decided once no undecided earlier request of another owner
  claims any of its values; every such request is accepted (anything earlier
  that could block it was accepted first and would have eliminated it);
* the undecided requests of other owners that share a value with a newly
  accepted one are rejected;
* repeat until nothing is undecided. The earliest undecided request is always
  decided, so every round makes progress; a round costs a few shuffles of the
  undecided requests only. Its outcomes are written out and its remainder is
  checkpointed, so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.session import run_dir


def _blocker(base: DataFrame, claim_id: str, owner: str, order: str, key: str) -> DataFrame:
    """(claim_id, block): the earliest order among undecided claims of another owner on the same value."""
    first = (base.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.min(F.struct(F.col(order).alias("o"), F.col(owner).alias("w"))).alias("_f")))
    others = (base.join(first, key).where(F.col(owner) != F.col("_f.w")).groupBy(key)
              .agg(F.min(order).alias("_s")))
    rows = base.select(claim_id, owner, key).join(first, key, "left").join(others, key, "left")
    block = F.when(F.col(owner) == F.col("_f.w"), F.col("_s")).otherwise(F.col("_f.o"))
    return rows.select(claim_id, block.alias(f"_block_{key}"))


def resolve_claims(requests: DataFrame, claim_id: str, owner: str, order: str, keys: list[str]
                   ) -> DataFrame:
    """(claim_id, accepted, lost_on) for every request; ``lost_on`` names the value kind lost on.

    ``order`` must be a sortable column giving a total order of requests.
    """
    outcomes = f"{run_dir(requests.sparkSession, 'claims')}/outcomes"
    undecided = requests.select(claim_id, owner, order, *keys).checkpoint(eager=True)
    accepted_now = lambda rows: rows.select(claim_id, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("lost_on"))
    decided = accepted_now(undecided.limit(0))
    decided.write.parquet(outcomes)
    while not undecided.isEmpty():  # each round decides at least the earliest request
        d = undecided
        ok = F.lit(True)
        for k in keys:
            d = d.join(_blocker(undecided, claim_id, owner, order, k), claim_id, "left")
            block = F.col(f"_block_{k}")
            ok = ok & (block.isNull() | (F.col(order) <= block))
        d = d.withColumn("_ok", ok).select(claim_id, owner, order, *keys, "_ok").checkpoint(eager=True)
        accepted = d.where("_ok")
        rest = d.where(~F.col("_ok"))
        lost = None
        for k in keys:
            winners = accepted.where(F.col(k).isNotNull()).select(k, F.col(owner).alias("_win")).distinct()
            hit = (rest.join(winners, k).where(F.col(owner) != F.col("_win"))
                   .select(claim_id).distinct().withColumn("lost_on", F.lit(k)))
            if lost is not None:
                hit = hit.join(lost.select(claim_id), claim_id, "left_anti")
                lost = lost.unionByName(hit)
            else:
                lost = hit
        lost = lost.checkpoint(eager=True)
        accepted_now(accepted).unionByName(lost.select(claim_id, F.lit(False).alias("accepted"), "lost_on")) \
            .write.mode("append").parquet(outcomes)
        undecided = rest.select(claim_id, owner, order, *keys).join(
            lost.select(claim_id), claim_id, "left_anti").checkpoint(eager=True)
    return requests.sparkSession.read.schema(decided.schema).parquet(outcomes)
