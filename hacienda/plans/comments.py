"""Severity grades of citizens' comments, learned from the people who rated some of them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grades run from 0, not toxic, to this one, threatening.
WORST_GRADE = 4
#: Each text is graded by a model that has seen none of its part's grades.
PARTS = 5
FEATURES, SHRINKAGE, STEPS = 1 << 14, 0.002, 60
#: About as many comments as one task holds while the models learn.
COMMENTS_PER_TASK = 50_000


def median_grades(ratings: DataFrame) -> DataFrame:
    """Per comment the number of usable grades and their median, the lower one of two in the middle."""
    usable = ratings.where(F.col("grade").between(0, WORST_GRADE))
    counts = [F.count_if(F.col("grade") <= g) for g in range(WORST_GRADE + 1)]
    median = reduce(lambda later, g: F.when(counts[g] * 2 >= F.count("*"), g).otherwise(later), range(WORST_GRADE, -1, -1), F.lit(None))
    return usable.groupBy("comment_id").agg(F.count("*").alias("ratings"), median.cast("int").alias("grade"))


def terms(text: Column) -> Column:
    """Words and pairs of neighbours, without accents, signs and the values of numbers."""
    plain = F.translate(F.lower(text), "áéíóúüñ", "aeiouun")
    words = F.filter(F.split(F.regexp_replace(plain, r"\d+", "0"), r"[^\p{L}0]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, 10**9), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def severity_labels(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every comment with its raters' median grade, if it has any, and the severity that its text speaks for.

    Texts are dealt into parts by their hash, so equal ones share a part, and each part is graded by a logistic
    regression over all graded comments of the others: no grade of the same text can influence a prediction.  The
    severity is the median of the predicted distribution, which keeps the expected distance to the grade smallest.
    Without any grades to learn from, every severity is 0.

    Learning keeps each task's comments in memory, so they are dealt into tasks by their number, whatever the files.
    """
    tasks = comments.count() // COMMENTS_PER_TASK + 1
    texts = comments.select("comment_id", F.coalesce("text", F.lit("")).alias("text")).repartition(tasks, "comment_id")
    graded = texts.join(median_grades(ratings), "comment_id", "left")
    dealt = graded.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS))).withColumn("terms", terms(F.col("text")))
    rows = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(dealt)
    known = rows.where("grade IS NOT NULL").select("part", "features", F.col("grade").cast("double").alias("label")).persist()
    learner = LogisticRegression(family="multinomial", regParam=SHRINKAGE, maxIter=STEPS)
    results = []
    for part in range(PARTS):
        own, others = rows.where(F.col("part") == part), known.where(F.col("part") != part)
        if others.isEmpty():
            results.append(own.withColumn("severity", F.lit(0)))
            continue
        chances = vector_to_array("probability")
        reached = [F.aggregate(F.slice(chances, 1, g + 1), F.lit(0.0), lambda a, x: a + x) < 0.5 for g in range(WORST_GRADE)]
        severity = reduce(lambda a, b: a + b, [r.cast("int") for r in reached])
        results.append(learner.fit(others).transform(own).withColumn("severity", severity))
    known.unpersist()
    columns = ["comment_id", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"), "grade", F.col("severity").cast("int").alias("severity")]
    return reduce(DataFrame.union, [r.select(*columns) for r in results])
