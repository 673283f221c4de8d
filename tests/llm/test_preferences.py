"""Preference pairs against a plain formatter. All conversations are made up for the tests."""

import random

from cityair.llm.preferences import format_preferences


def plain(chosen, rejected):
    chosen, rejected = chosen or [], rejected or []
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n][:2] == rejected[n][:2]:
        n += 1

    def write(turns):
        text, spans = "", []
        for role, body, *_ in turns:
            text += f"<|{role or 'user'}|>\n"
            start = len(text)
            text += f"{body or ''}<|end|>\n"
            if role == "assistant":
                spans.append((start, len(text)))
        return text, spans

    return write(chosen[:n])[0], *write(chosen[n:]), *write(rejected[n:])


def test_pairs_match_a_plain_formatter(spark):
    rng = random.Random(9)
    turn = lambda: (rng.choice(["user", "assistant", None, "system"]), rng.choice(["Hi", "Yes", None, "", "é\U0001f600"]))
    pairs = [(None, None), ([], [("user", "Hi")]), ([("user", "Hi")], [("user", "Hi")]), ([("user", "Hi")], None)]
    for _ in range(150):
        shared = [turn() for _ in range(rng.randrange(4))]
        pairs.append((shared + [turn() for _ in range(rng.randrange(4))], shared + [turn() for _ in range(rng.randrange(4))]))
    kind = "array<struct<role:string,text:string>>"
    table = spark.createDataFrame([(i, a, b, "x") for i, (a, b) in enumerate(pairs)], f"pair long, chosen {kind}, rejected {kind}, prompt string")
    got = {r["pair"]: (r["prompt"], r["chosen"], [tuple(s) for s in r["chosen_mask"]], r["rejected"], [tuple(s) for s in r["rejected_mask"]])
           for r in format_preferences(table, "pair").collect()}
    assert got == {i: plain(a, b) for i, (a, b) in enumerate(pairs)}
    assert format_preferences(table.limit(0), "pair").count() == 0
    plan = format_preferences(table, "pair")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
