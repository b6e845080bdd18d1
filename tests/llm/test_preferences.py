import pytest
from pyspark.errors import PySparkException

from jsonloom.llm.preferences import format_preferences

# Made-up chat turns: (pair, chosen, turn, role, text)
TURNS = [
    (1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, True, 2, "user", "Why?"), (1, True, 3, "assistant", "Because."),
    (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "Hello"), (1, False, 2, "user", "Why?"), (1, False, 3, "assistant", "No."),
    (1, False, 3, "assistant", "No."),
    (2, True, 0, "user", "A"), (2, False, 0, "user", "A"), (2, False, 1, "assistant", None),
    (3, True, 0, None, "x"), (3, True, None, "system", "y"), (None, False, 0, "user", "z"),
]


def test_prompt_is_rendered_once_and_completions_are_masked(spark):
    df = spark.createDataFrame([(*t, "extra") for t in TURNS], "pair_id long, chosen boolean, turn long, role string, text string, prompt string")
    got = {r.pair_id: r for r in format_preferences(df, opening="[%s]", closing="/").collect()}
    assert len(got) == 4
    assert (got[1].prompt, got[1].prompt_turns) == ("[user]Hi/[assistant]Hello/[user]Why?/", 3)
    assert (got[1].chosen, got[1].rejected) == ("[assistant]Because./", "[assistant]No./")
    assert [tuple(p) for p in got[1].chosen_parts] == [("[assistant]", False), ("Because./", True)]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == ("[user]A/", "", "[assistant]/")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", "[system]y/[]x/", "")
    assert (got[None].chosen, got[None].rejected) == ("", "[user]z/")
    assert [p.trained for p in got[None].rejected_parts] == [False, False]
    assert format_preferences(df.limit(0)).count() == 0


def test_turns_of_neither_side_raise(spark):
    # Made-up chat turns
    df = spark.createDataFrame([(1, True, 0, "user", "Hi"), (1, None, 1, "assistant", "Hello")], "pair_id long, chosen boolean, turn long, role string, text string")
    with pytest.raises(PySparkException, match="no value in chosen"):
        format_preferences(df).collect()
