"""Suggest priorities for tickets, learned from the tickets that have one."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise

PRIORITIES = ("Low", "Medium", "High", "Critical")
FOLDS = 3
MOST_SIGNS = 4096        # signs the model may look at, the most frequent ones
LEAST_SHARE = 0.005      # of all tickets that must show a sign
WORD = r"[\p{L}\p{N}]+"


def signs(tickets: DataFrame) -> Column:
    """What the model sees of a ticket: words of the title, words of the description, category and customer."""
    words = lambda column, mark: F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(WORD), 0), lambda w: F.concat(F.lit(mark), w))
    known = lambda column, mark: F.concat(F.lit(mark), F.coalesce(tickets[column].cast("string"), F.lit("")))
    return F.array_distinct(F.concat(words(tickets["title"], "title:"), words(tickets["description"], "description:"),
                                     F.array(known("category", "category:"), known("customer_id", "customer:"))))


def priority_chances(tickets: DataFrame) -> DataFrame:
    """The chance of each priority for every ticket, and the likeliest one as ``suggested``.

    Tickets are dealt into folds by id, and each fold is judged by a model of the other folds, so a ticket's own priority
    never counts for itself. The penalty is as large as chance alone would make a useless sign look, so such signs get no weight
    and the chances fall back to the priorities' overall shares. One blank example of each priority keeps all chances above zero.
    """
    spark = tickets.sparkSession
    label = F.array_position(F.array(*[F.lit(p) for p in PRIORITIES]), F.col("priority")) - 1
    rows = tickets.select("id", F.when(label >= 0, label.cast("double")).alias("label"), signs(tickets).alias("signs"),
                          F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"))
    blank = spark.createDataFrame([(None, float(i), ["blank"], -1) for i in range(len(PRIORITIES))], rows.schema)
    out = run_dir(spark, "priority-model")
    rows = materialise(rows.unionByName(blank), f"{out}/signs")
    # Given a number instead of a share, the vectorizer need not keep all words of all tickets in memory to count the tickets.
    least = max(1.0, LEAST_SHARE * rows.count())
    counted = CountVectorizer(inputCol="signs", outputCol="features", binary=True, minDF=least, vocabSize=MOST_SIGNS).fit(rows)
    rows = materialise(counted.transform(rows).drop("signs"), f"{out}/features")
    judged = []
    for fold in range(FOLDS):
        examples = rows.where(F.col("label").isNotNull() & (F.col("fold") != fold))
        # The largest pull that so many useless signs have on so many examples by chance.
        noise = 0.5 * math.sqrt(2 * math.log(2 * len(PRIORITIES) * len(counted.vocabulary)) / examples.count())
        model = LogisticRegression(family="multinomial", regParam=noise, elasticNetParam=1.0, maxIter=50).fit(examples)
        judged.append(model.transform(rows.where(F.col("fold") == fold)).select("id", vector_to_array("probability").alias("chances")))
    names = F.array(*[F.lit(p) for p in PRIORITIES])
    likeliest = F.array_position("chances", F.array_max("chances")).cast("int")
    return reduce(DataFrame.unionByName, judged).select(
        "id", *[F.col("chances")[i].alias(p.lower()) for i, p in enumerate(PRIORITIES)],
        F.element_at(names, likeliest).alias("suggested"))
