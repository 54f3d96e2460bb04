import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from refundline.llm import quality, toxicity
from refundline.llm.labels import held_out, training_rows

LABELS = "doc_id long, quality int, toxic int"


def held(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: every fifth repeats one word, every fourth holds an insult, disguised in the held-out ones."""
    import random
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8)))
    found = []
    for i in range(700):
        words = [word()] * 60 if i % 5 == 0 else [word() for _ in range(60)]
        if i % 4 == 0:
            words[10:12] = [rng.choice(["gobdaw", "plonker"]), "gobdaw"]
            if held(i):
                words[10:12] = [["g0bdaw", "g o b d a w", "gobdaaaaw", "pl0nker"][i // 4 % 4]]
        found.append((i, " ".join(words), "s"))
    return found


def labels(spark, rows):
    return spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0)) for i, *_ in rows], LABELS)


def test_held_out_part(spark):
    ids = [r["id"] for r in spark.range(200).filter(held_out(F.col("id"))).collect()]
    assert ids == [i for i in range(200) if held(i)]


def test_every_label_outside_the_held_out_part_is_learned_from(spark):
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    rows = training_rows(ids, ids.withColumn("toxic", (F.col("doc_id") % 2).cast("int")), "toxic")
    assert rows.agg(F.count("*"), F.countDistinct("doc_id")).first() == (sum(not held(i) for i in range(30_000)),) * 2


def test_texts_are_not_shuffled_to_find_their_labels(spark, documents, rows):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = toxicity.first_copies(documents(rows + rows[:100]), labels(spark, rows))
        plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert sorted(r["doc_id"] for r in found.collect()) == [i for i, *_ in rows if not held(i)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not [columns for columns in shuffled if re.search(r"\btext#", columns)]


def test_only_chosen_texts_are_shuffled(spark, documents, rows):
    """Of 700 texts three are chosen; a wrong doc_id for a text chooses nothing."""
    table = documents(rows + rows[:100])
    ids = {r["doc_id"]: r["id"] for r in table.select("doc_id", F.xxhash64("text").alias("id")).collect()}
    chosen = spark.createDataFrame([(i, ids[i], 1.0) for i in (3, 200, 699)] + [(4, ids[6], 0.0)], "doc_id long, text_id long, label double")
    found = toxicity.chosen_texts(table, chosen)
    assert sorted(found.collect()) == [(i, rows[i][1], 1.0) for i in (3, 200, 699)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("may_be_chosen")


def test_rules_find_poor_texts(spark, documents, rows):
    kept = quality.keep_good(documents(rows), labels(spark, rows))
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids == {i for i, *_ in rows if i % 5}
    assert kept.columns == documents(rows).columns


def test_disguised_insults_are_found(spark, documents, rows):
    kept = toxicity.drop_toxic(documents(rows), labels(spark, rows))
    ids = {r["doc_id"] for r in kept.collect()}
    wrong = [i for i, *_ in rows if held(i) and (i in ids) != (i % 4 > 0)]
    assert len(wrong) <= 0.03 * sum(held(i) for i, *_ in rows)


def test_spaced_insults_are_found_beside_punctuation_and_short_words(spark, documents, rows):
    """The insults and the texts around them are made up."""
    toxic = ["g o b d a w.", '"g o b d a w"', "a g o b d a w", "g o b d a w i", "u p l 0 n k e r!", "(p l o n k e r),"]
    clean = ["a m e l o n.", "s t o n e"]
    around = rows[1][1]
    added = [(1000 + i, f"{around} {phrase} {around}", "s") for i, phrase in enumerate(toxic + clean)]
    kept = toxicity.drop_toxic(documents(rows + added), labels(spark, rows)).filter("doc_id >= 1000").collect()
    assert sorted(r["doc_id"] - 1000 for r in kept) == [len(toxic), len(toxic) + 1]


def test_letters_are_parted_into_known_words():
    costs = {"a": 2.0, "al": 7.0, "loser": 8.0, "rape": 8.0, "grape": 8.0, "you": 3.0}
    assert [toxicity.part_words(w, costs) for w in ["aloser", "grape", "youxyz", ""]] == [["a", "loser"], ["grape"], ["you", "xyz"], []]
    assert toxicity.SPACED("so s c u m. and") == ["s c u m."]


@pytest.mark.parametrize("keep", [quality.keep_good, toxicity.drop_toxic])
def test_without_texts_or_labels(spark, documents, keep, words):
    none = labels(spark, [])
    assert keep(documents([]), none).count() == 0
    odd = documents([(1, None, None), (1, None, None), (2, "", None), (3, words(20_000, 1), None)])
    one_kind = spark.createDataFrame([(3, 1, 0), (None, 1, 0), (2, None, None)], LABELS)
    assert keep(odd, one_kind).count() == 4


def test_likeliest_letters_are_restored():
    counts = np.zeros((toxicity.CLASSES,) * toxicity.ORDER)
    for word in ["clown", "idle", "stone"] * 50:
        classes = [0, 0, 0, *map(toxicity.letter_class, word), 0]
        for i in range(len(classes) - 3):
            counts[tuple(classes[i : i + 4])] += 1
    costs = toxicity.letter_costs(counts.ravel())
    assert [toxicity.restore(w, costs) for w in ["c1own", "1dle", "$t0n3", "s t o n e", "cl-o-wwwn"]] == ["clown", "idle", "stone", "stone", "clown"]
    speller = toxicity.Speller(costs)
    # Made-up disguises at a word's end, and letters two spaces apart.
    assert "stone" in speller.readings("ston3") and "cross" in speller.readings("cro$$.") and speller.readings("2024") == ["2024"]
    assert "s t o n e" in speller.words("the  s  t  o  n  e")
