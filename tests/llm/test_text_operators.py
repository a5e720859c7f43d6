"""Operators on texts against brute force, on small made-up tables with NULL, empty, repeated and very long rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from hrlens.llm import bin_packing, byte_bpe, line_dedup, near_duplicates, ngram_model, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def invented_texts():
    """Made-up word sequences: plain ones, copies, near copies, and odd cases."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(30, 90))) for _ in range(60)]
    for i in range(12):
        changed = texts[i].split()
        changed[pick.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3].upper(), None, "", " \n\t ", "one", "one two", "x" * 30_000, texts[5] + "\n" + texts[6], "a b c d e f g h " * 4000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}", len(text or ""), "clash") for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keys string").repartition(3)


def test_quality_measurements(documents, texts):
    ledger = {r["doc_id"]: r["ledger"] for r in quality_rules.rule_ledger(documents).collect()}
    for i, text in texts:
        found, covered, places = words(text), set(), {}
        for at in range(len(found) - 7):
            places.setdefault(tuple(found[at : at + 8]), []).append(at)
        for starts in places.values():
            if len(starts) > 1:
                covered.update(at + step for at in starts for step in range(8))
        assert (ledger[i].n_words, ledger[i].word_chars, ledger[i].n_repeat_words) == (len(found), sum(map(len, found)), len(covered))


def test_quality_verdicts_of_symbols_and_repeated_lines(spark, tmp_path):
    # Made-up texts: plain words, the same with symbols, with repeated lines, and with one sentence again and again.
    plain = " ".join(f"word{i}" for i in range(40))
    texts = [plain, plain + " #*$% &|<> ##", "\n".join([plain] + ["a line"] * 3 + [" ", " ", "a  line"]), "one two three four five six seven eight\n" * 3, None, "$ few"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in quality_rules.document_quality(spark, str(tmp_path)).collect()}
    assert [rows[i].n_symbols for i in range(6)] == [0, 10, 0, 0, 0, 1]
    assert [rows[i].n_dup_lines for i in range(6)] == [0, 0, 2, 2, 0, 0]
    assert [rows[i].base_failed for i in range(6)] == [False, False, False, True, True, True]
    assert [rows[i].kept for i in range(6)] == [True, True, True, False, False, False]


def test_ablations_count_documents_by_rule(documents):
    rows = {(r.policy, r.rule): r for r in quality_rules.ablations(quality_rules.rule_ledger(documents)).collect()}
    few = sum(len(words(text)) < 20 for _, text in invented_texts())
    assert rows["base", "few_words"].failed == few == rows["base", "few_words"].failed_only_this


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = {}
    for i, text in texts:
        found = re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words(text))).split(" ") if words(text) else []
        sets[i] = {tuple(found[at : at + 3]) for at in range(max(len(found) - 2, min(len(found), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(documents, shingle_words=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_pairs_at_the_threshold_rarely_miss_every_table(percent):
    entries, minima = near_duplicates.table_sizes(percent)
    assert 1 - (1 - (1 - (percent / 100) ** minima) ** entries) ** 2 <= 0.001
    pick = np.random.default_rng(4)
    missed = 0
    for _ in range(200):
        items = pick.integers(0, 1 << 63, 200, dtype=np.uint64)
        alone = 100 - percent
        a, b = near_duplicates._entries([items[alone:], items[: 200 - alone]], entries, minima)
        missed += not ((a == b)[:entries].any() and (a == b)[entries:].any())
    assert missed <= 2


def test_tables_without_rows(documents):
    none = documents.where("false")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert bin_packing.pack(none, bin_packing.TEXT_SIZE, "source", "text").count() == 0
    assert ngram_model.score_texts(none, "doc_id", "text", F.lit(False)).count() == 0


def test_lines_within_two_edits_go(spark):
    line = " ".join(f"word{i}" for i in range(25))
    rows = [(1, f"{line}\nshort"), (2, f"head\n  {line.replace('word7 ', 'wrd7 ')}x\nshort"), (3, line.replace("word7 ", "other ")), (4, None), (None, line)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(frame).collect()}
    assert kept[1] == (rows[0][1], 0) and kept[2] == ("head", 2) and kept[3][1] == 0
    assert kept[4] == (None, 0) and kept[None] == (line, 0)


def test_a_line_stays_where_few_documents_share_it(spark):
    # Made-up site furniture, a heading that two documents share, and a refrain inside one document.
    notice = "Subscribe to our newsletter today"
    texts = [f"{notice}\nOverview\nhey\nhey", f"Overview\n{notice.upper()}\nown words", f"Menu\n{notice}!", "MENU\nrest", "Menu\nMen"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(frame, shared=3).collect()}
    assert kept == {0: (texts[0][:-4], 1), 1: ("Overview\nown words", 1), 2: ("Menu", 1), 3: ("rest", 1), 4: ("Men", 1)}


@pytest.mark.parametrize("shared", [2, 4])
def test_repeated_lines_equal_brute_force(spark, shared):
    """Every pair of lines is compared. Made-up lines of all lengths, with edits, repeated ids and rows, and clashing columns."""
    pick = random.Random(8)
    base = ["".join(pick.choices("abcde fgh", k=size)).strip() or "x" for size in [1, 4, 9, 14, 15, 16, 17, 18, 30, 31, 32, 33, 34, 60, 61, 90] * 3]

    def edited(line):
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            at = pick.randrange(len(line) + 1)
            line = line[:at] + pick.choice(["", "q", "É"]) + line[at + pick.randrange(2) :]
        return pick.choice(["", " ", "\t"]) + pick.choice([line, line.upper()])

    texts = ["\n".join(edited(pick.choice(base)) for _ in range(pick.randrange(1, 9))) for _ in range(90)] + [None, "", "\n\n", texts_of_one_line(base)]
    rows = [(i // 2 if i < 8 else i, text, "clash", 5, 7) for i, text in enumerate(texts)]
    rows += rows[20:23]
    places = {}
    for i, text, *_ in rows:
        for number, line in enumerate((text or "").split("\n")):
            if line.split():
                places[i, text, number] = re.sub(b"[A-Z]", lambda m: m[0].lower(), line.strip().encode())
    lines = sorted(set(places.values()))
    group = dict(zip(lines, range(len(lines))))
    for a, b in itertools.combinations(lines, 2):
        edits = min(min(len(a), len(b)) // 16, 2)
        if group[a] != group[b] and abs(len(a) - len(b)) <= edits and edit_distance(a, b) <= edits:
            old, new = group[b], group[a]
            group = {line: new if g == old else g for line, g in group.items()}
    order = lambda text: spark_hash[text]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _id string, lines int, n_removed int").repartition(4)
    spark_hash = {r.text: r.h for r in frame.select("text", F.xxhash64("text").alias("h")).distinct().collect()}
    members = {}
    for (i, text, number), line in places.items():
        members.setdefault(group[line], {}).setdefault((i, order(text), text), []).append(number)
    gone = {(i, text): set() for i, text, *_ in rows}
    for documents in members.values():
        for document in documents:
            numbers = set(documents[document])
            everything = len(documents) >= shared and document[:2] != min(d[:2] for d in documents)
            gone[document[0], document[2]] |= numbers if everything else numbers - {min(numbers)}
    want = Counter()
    for i, text, *rest in rows:
        left = None if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i, text])
        want[i, left, "clash", 5, len(gone[i, text])] += 1
    got = line_dedup.without_repeated_lines(frame, shared=shared)
    assert got.columns == ["doc_id", "text", "_id", "lines", "n_removed"]
    assert Counter(tuple(r) for r in got.collect()) == want
    assert sum(map(len, gone.values())) > 100


def texts_of_one_line(lines):
    return " ".join(lines) * 200


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_within_band():
    pick = random.Random(3)
    for _ in range(3000):
        a, b = (bytes(pick.choices(b"ab", k=pick.randrange(9))) for _ in range(2))
        assert line_dedup.within_edits(a, b) == (edit_distance(a, b) <= 2), (a, b)


def test_language_model_base_scores_and_gain(documents, texts):
    tokens = {i: (text or "").encode().lower().split() + [None] for i, text in texts}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    seen = Counter(w for i in tokens if not out[i] for w in tokens[i])
    total, unit = sum(seen.values()), math.log10(sum(seen.values()) + 0.5 * (len(seen) + 1))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    for r in ngram_model.score_texts(documents, "doc_id", "text", held_out).collect():
        mine = tokens[r.id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.id], len(mine), sum(seen[w] > 0 for w in mine), total)
        assert r.base_score == pytest.approx(sum(math.log10(seen[w] + 0.5) - unit for w in mine), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def expected_scores(tokens, learns):
    """Scores by an interpolated bigram model in plain Python; ``tokens`` has a list per text, ``learns`` says which train it."""
    train = [mine for mine, use in zip(tokens, learns) if use]
    words = Counter(w for mine in train for w in mine)
    pairs = Counter(p for mine in train for p in zip([None, *mine], mine))
    total, before = sum(words.values()), lambda w, first: len(train) if first else words[w]
    bucket = lambda n: n.bit_length()
    cells = Counter()
    for mine in train:
        for i, (a, b) in enumerate(zip([None, *mine], mine)):
            n = before(a, i == 0)
            cells[bucket(n), (pairs[a, b] - 1) / max(n - 1, 1), (words[b] - 1) / (total - 1)] += 1
    none = 1 / (len(words) + 1)
    weights = {k: (1 / 3, 1 / 3, 1 / 3) for k, *_ in cells}
    for _ in range(60):
        sums = {k: [0.01] * 3 for k in weights}
        for (k, *given), n in cells.items():
            parts = [w * g for w, g in zip(weights[k], [*given, none])]
            sums[k] = [s + n * part / sum(parts) for s, part in zip(sums[k], parts)]
        weights = {k: [s / sum(found) for s in found] for k, found in sums.items()}
    rare = weights.get(1, (1 / 3, 1 / 3, 1 / 3))
    weights[0] = [0, rare[1] / (rare[1] + rare[2]), rare[2] / (rare[1] + rare[2])]
    scores = []
    for mine in tokens:
        score = 0
        for i, (a, b) in enumerate(zip([None, *mine], mine)):
            n = before(a, i == 0)
            pair, word, rest = weights.get(bucket(n), (1 / 3, 1 / 3, 1 / 3))
            score += math.log10(pair * pairs[a, b] / max(n, 1) + word * words[b] / total + rest * none)
        scores.append(score)
    return scores


def test_language_model_scores_equal_a_plain_model(spark):
    # A made-up language in which each word has a few usual followers, with some unknown words in the held-out texts.
    pick = random.Random(4)
    follow = {i: pick.choices(range(200), k=4) for i in range(200)}
    texts = []
    for i in range(300):
        at, mine = pick.randrange(200), []
        for _ in range(pick.randrange(5, 60)):
            at = pick.choice(follow[at]) if pick.random() < 0.9 else pick.randrange(200)
            mine.append(f"new{at}" if i % 5 == 0 and pick.random() < 0.02 else f"w{at}")
        texts.append(" ".join(mine))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = sorted(ngram_model.score_texts(frame, "doc_id", "text", F.col("doc_id") % 5 == 0).collect(), key=lambda r: r.id)
    want = expected_scores([[*words(text), None] for text in texts], [i % 5 > 0 for i in range(300)])
    # Estimates are grouped by quarters of a power of two while the weights are learned.
    assert [r.score for r in rows] == pytest.approx(want, rel=0.01)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_byte_bpe_equals_the_tiktoken_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = byte_bpe.BytePairEncoder.from_file(path)
    other = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    odd = ["I'll say 'S  \n\n x\x85\x1c", "漢字" * 90, "=-" * 500, "  a   b ", "\U0001f389\u200d1\u00b2"]
    for text in [text for _, text in texts] + odd:
        ids = encoder.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == (other.encode_ordinary(text) if text else [])
        assert encoder.decode(ids) == (text or "").encode()
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, path), path).select("doc_id", "decoded", "keys").collect()
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (text or "").encode() for i, text in texts}


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: "nastyword" and its inflections stand for insults.
    pick = random.Random(9)
    rows = []
    for i in range(600):
        text = pick.choices(["plain", "quiet", "river", "stone", "walks", "along"], k=40)
        for _ in range(0 if i % 3 else 1 + i % 4):
            text[pick.randrange(40)] = "nastyword" + pick.choice(["", "s", "ed", "ing"])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_severity(frame.drop("toxic"), frame.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.with_severity(frame.where("doc_id >= 400").withColumnRenamed("toxic", "label"), model)
    assert found.where("toxic <> (label = 1)").count() == 0
    assert toxicity.with_severity(spark.createDataFrame([(None,), ("",)], "text string"), model).where("toxic").count() == 0
    more = [(n, " ".join(["plain"] * (40 - n) + ["nastyword", "nastywords", "nastyworded", "nastywording"][:n])) for n in range(5)]
    severity = [r.severity for r in toxicity.with_severity(spark.createDataFrame(more, "n int, text string"), model).orderBy("n").collect()]
    assert severity == sorted(severity) and severity[0] < 0.5 and 1 < severity[-1] <= 2


def test_packing_keeps_every_word_and_separates_sources(documents, texts):
    rows = bin_packing.pack(documents, bin_packing.TEXT_SIZE, "source", bin_packing.TEXT_CLUSTER, capacity=256).collect()
    placed, sources = Counter(), {}
    for r in rows:
        placed[r.doc_id] += r.n_words
        sources.setdefault((r.shard, r.bin), []).append((r.position, r.n_words, r.doc_id % 3))
    assert placed == {i: len(words(text)) + 1 for i, text in texts}
    for parts in sources.values():
        parts.sort()
        assert [p for p, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= 256 and len({s for *_, s in parts}) == len(parts)


def test_pieces_go_to_the_tightest_bin_without_conflict():
    """Every choice is compared with a search through all bins."""
    pick = random.Random(6)
    packer, bins = bin_packing.BestFit(100), []
    for _ in range(2000):
        size, source, cluster = pick.randrange(0, 101), pick.choice([None, *range(9)]), pick.choice([None, *range(40)])
        number, position = packer.place(size, source, cluster)
        fits = [b for b in bins if b["room"] >= size and b["room"] and not {("s", source), ("c", cluster)} & b["held"]]
        if fits:
            assert bins[number] in fits and bins[number]["room"] == min(b["room"] for b in fits)
        else:
            assert number == len(bins)
            bins.append({"room": 100, "held": set()})
        assert position == 100 - bins[number]["room"]
        bins[number]["room"] -= size
        bins[number]["held"] |= {(kind, value) for kind, value in (("s", source), ("c", cluster)) if value is not None}


def test_near_copies_are_packed_apart(spark, tmp_path):
    # Made-up copies of one text, each with another last word and from another source.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{text} end{i}", f"s{i}") for i in range(6)] + [(6, "something else", "s6"), (7, "", "s7"), (8, " ", "s8")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    bins = {r.doc_id: (r.shard, r.bin) for r in bin_packing.packed_documents(spark, str(tmp_path)).collect()}
    assert len(bins) == 9 and len({bins[i] for i in range(6)}) == 6


def test_pipeline_keeps_the_columns_and_ends_packed(spark, tmp_path, documents):
    documents.drop("keys").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "shard", "bin"} <= set(packed.columns)
    kept = {r.doc_id for r in packed.collect()}
    assert kept >= {0, 20, 59} and not kept & {62, 74, 75}
