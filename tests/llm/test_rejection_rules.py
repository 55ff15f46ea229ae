"""Quality rules: counts against plain Python, and cutoffs on made-up labels."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import rejection_rules

TEXTS = [
    None, "", " \n\t ", "one", "a b", "a b c a b c", "a b c\na b c\n a b c\n\n\n", "x\x1cy z\x85w 　 v\x0bu", "a a a a a", "#$ % & <|> *",
    "Ünïcode wörds 👩‍👧 ünïcode", "word " * 60, " ".join(map(str, range(3000))) + "\n" + " ".join(map(str, range(2999))),
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)]


def test_counts():
    assert [list(x) for x in zip(*rejection_rules.count_text(pa.array(TEXTS)))] == [plain_counts(x) for x in TEXTS]


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.05), (3, 50, 0.1), (50, 51, 0.9), (7, 7, 0.5), (40, 900, 0.05), (0, 1, 0.02)])
def test_binomial_tail(k, n, p):
    exact = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert rejection_rules.binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def made_up(count, start, lang, rng):
    """Labelled texts of 80 words: bad ones have long words."""
    for i in range(start, start + count):
        good = rng.random() < 0.8
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8) if good else rng.randint(7, 14))) for _ in range(80)]
        yield i, " ".join(words), lang, int(good)


def test_cutoffs_spare_good_documents(spark):
    rng = random.Random(2)
    rows = [*made_up(1500, 0, "en", rng), *made_up(1500, 5000, None, rng), *made_up(20, 9000, "rare", rng)]
    odd = [(9100 + i, text, "en", None) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, quality int").withColumn("stratum", F.lit("extra"))
    result = rejection_rules.apply_rules(df.drop("quality"), df.select("doc_id", "quality"))
    found = {x.doc_id: x for x in result.collect()}
    assert len(found) == len(rows) + len(odd)
    for lang, low in (("en", 0), (None, 5000)):
        kept = {good: [found[i].kept for i, _, own, label in rows if own == lang and label == good] for good in (0, 1)}
        assert sum(kept[1]) >= (1 - rejection_rules.LIMIT) * len(kept[1])
        assert sum(kept[0]) <= 0.1 * len(kept[0])
    assert all(found[i].kept for i, *_ in rows if i >= 9000)  # too few labels to vouch for a cutoff
    for i, text, *_ in odd:
        counts = plain_counts(text)
        assert [found[i][x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == counts[:3] + counts[4:]
        assert found[i].base_failed == (counts[0] < 50 or counts[5] * 2 > counts[0])
        assert not (found[i].base_failed and found[i].kept)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 60, "en"), (2, " ".join(map(str, range(60))), "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {x.doc_id: x.kept for x in rejection_rules.apply_rules(docs, labels).collect()} == {1: False, 2: True}
    assert rejection_rules.apply_rules(docs.limit(0), labels).count() == 0
