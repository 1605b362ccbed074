"""Jobs send what they look up to the rows, not the rows' every word or value."""


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sequences_carry_their_label_along(spark, small_dir):
    from learnkit.plans import reviews

    plan = _plan(reviews.sequences(spark, small_dir))
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan.split("FlatMapCoGroupsInArrow")[0]


def test_character_scores_are_looked_up_without_moving_positions(spark):
    from pyspark.sql import functions as F

    from learnkit.models.char_lm import fit_char_lm, score_char_lm

    texts = spark.createDataFrame([(1, 0, "abab"), (2, 1, "baba")], "id long, label int, text string")
    plan = _plan(score_char_lm(fit_char_lm(texts, "id", F.col("text"), "label"), texts, "id", F.col("text")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1
