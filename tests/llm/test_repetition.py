import random
import re
from collections import Counter

from postflow.llm.repetition import LINE_CHARS_LIMIT, LINE_LIMIT, NGRAM_LIMITS, measure, with_repetition


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def covered(n):
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(grams)
        return {i + j for i, g in enumerate(grams) if counts[g] > 1 for j in range(n)}

    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    later = [line for i, line in enumerate(lines) if line in lines[:i]]
    chars, repeat = sum(map(len, words)), len(covered(3))
    failed = len(words) < 50 or 100 * repeat > 50 * len(words)
    kept = (not failed and all(sum(len(words[i]) for i in covered(n)) <= limit * chars for n, limit in NGRAM_LIMITS.items())
            and len(later) <= LINE_LIMIT * len(lines) and sum(map(len, later)) <= LINE_CHARS_LIMIT * len(text))
    return len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), len(later), repeat, failed, kept


def made_texts():
    draw = random.Random(4)
    out = [None, "", "\n \n", "a b c", "x\n" * 80, "   é\x85b " * 30, "# * $\r\n# * $\r\n|<>&%"]
    for i in range(150):
        words = ["".join(draw.choices("abcé😀#", k=draw.randrange(1, 7))) for _ in range(draw.choice([30, 80, 400]))]
        if i % 2:
            words += words[:draw.randrange(40)] + ["x"] + words[:draw.randrange(20)]
        text = "".join(w + draw.choice("     \n\t") for w in words)
        out.append(text + "\n".join([text.split("\n")[0]] * draw.randrange(4)))
    return out


def test_measures_equal_a_plain_count():
    for text in made_texts():
        got = measure(text)
        assert (*got[:5], got[8], got[9]) == plain(text), text


def test_columns(spark):
    texts = [*made_texts()[:20], "word " * 300_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, kept int")
    out = with_repetition(df).collect()
    assert {r.doc_id: r.kept for r in out} == {i: measure(t)[9] for i, t in enumerate(texts)}
    assert with_repetition(df.limit(0)).count() == 0
