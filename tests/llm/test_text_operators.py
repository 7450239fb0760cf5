"""Text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import (bpe_codec, components, exact_dedup, jobs, language_id, line_dedup, ngram_join, packing, personal_data,
                            quality_classifier, quality_rules, token_counts)

SPACE = r"[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, copies, near copies, a repeated passage, other scripts and a long one."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["don't", "é́", "日本", "<|endoftext|>", "$$", "a\x1cb"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(25)]
    near = [re.sub(r"w7\w*", "x", t, count=1) for t in base]
    long = " ".join(rng.choices(words, k=9000))
    odd = [None, "", " \n\t ", "a", "a  b   c \n d ", " a   b", "same line here again my friend\n" * 3]
    return [*odd, *base, *base[:9], *near, long, long + " end", long.replace(" ", "\n")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents, with further columns whose names could clash."""
    rows = [(i, t, "en", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, part string").repartition(3)


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def test_exact_copies(docs, texts):
    plain = [re.sub(SPACE, "", t or "") for t in texts]
    best = {}
    for i, p in enumerate(plain):
        best[p] = min(best.get(p, (1, 0)), (-len(texts[i] or ""), i))
    sizes = Counter(plain)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.deduplicate(docs).collect()}
    assert got == {i: (best[p][1], sizes[p], best[p][1] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(plain)}


def test_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_documents_in_many_buckets(docs, monkeypatch):
    """Few shingles a bucket change no group, and a shingle takes 12 bytes in any number of buckets."""
    want = sorted(ngram_join.similar_groups(docs).collect())
    monkeypatch.setattr(ngram_join, "BUCKET_SHINGLES", 100)
    assert sorted(ngram_join.similar_groups(docs).collect()) == want
    found = np.random.default_rng(5).integers(0, 2**64, 20_000, np.uint64)
    for buckets in (1, 2_000):
        dealt = ngram_join.deal_shingles(found, np.repeat(np.arange(1, 41), 500), buckets)
        assert sum(len(x) for c in ("owners", "shingles") for x in dealt.column(c).to_pylist()) == 12 * len(found)


def test_components_of_chains(spark):
    """Two chains with mixed node numbers, a repeated link and a link of a node to itself."""
    order = random.Random(3).sample(range(60), 60)
    chains = order[:40], order[40:]
    links = [pair for c in chains for pair in zip(c, c[1:])] + [(order[1], order[0]), (order[5], order[5])]
    got = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: min(c) for c in chains for node in c}


def test_text_counts(docs, texts):
    def count(t):
        w, lines = words(t), [x for x in (t or "").split("\n") if words(x)]
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {i + k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered)

    labels = docs.select("doc_id", F.lit(1).alias("quality")).limit(5)
    got = {r[0]: tuple(r)[1:6] for r in quality_rules.apply_rules(docs, labels).collect()}
    assert got == {i: count(t) for i, t in enumerate(texts)}


def test_cutoffs_hold_their_risk(spark):
    """Symbols mark bad texts; long words are as common in good ones, so that rule must stay unused."""
    rows = [("en", i % 2 == 0, 100, 900 if i % 10 < 2 else 400, 0 if i % 2 == 0 else 80, 1, 0, 0) for i in range(6000)]
    counted = spark.createDataFrame(rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    assert {r.rule for r in quality_rules.certified_cutoffs(counted).collect()} == {"symbols_per_word"}
    assert quality_rules.certified_cutoffs(counted.limit(40)).count() == 0


def test_word_bpe_round_trip(docs, texts):
    from tokenizers import Tokenizer

    vocabulary = jobs.vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in bpe_codec.encode_decode(docs, vocabulary).collect()}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_packed_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    vocabulary = jobs.vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    pieces = packing.cut_documents(docs, vocabulary, 64).cache()
    ids = {}
    for r in sorted(packing.wide_ids(pieces).collect(), key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    packed = packing.pack(pieces, ["doc_id", "start"], {"tokens": (F.col("length"), 64), "segments": (F.lit(1), 3)}).toPandas()
    assert len(packed) == pieces.count()
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.length.sum() <= 64 and len(rows) <= 3 and rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist()


def test_prompts_leave_room_for_loss(spark):
    """Made-up instruction data: prompts bear no loss, and the limit on loss is below that on tokens."""
    rng = random.Random(6)
    rows = [(i, rng.randint(5, 60), i % 2) for i in range(400)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, answer int")
    requests = {"tokens": (F.col("length"), 100), "segments": (F.lit(1), 5), "loss": (F.col("length") * F.col("answer"), 60)}
    packed = packing.pack(pieces, ["doc_id"], requests).toPandas()
    loss = (packed.length * packed.answer).groupby(packed.sequence_id).sum()
    tokens = packed.groupby("sequence_id").length.sum()
    assert len(packed) == 400 and loss.max() <= 60 and tokens.max() <= 100 and packed.groupby("sequence_id").size().max() <= 5
    assert tokens.mean() > 90


def test_frequent_words_are_encoded_once_a_task():
    import pyarrow as pa

    table = bpe_codec.WordTable(jobs.vocabulary("word_bpe_49k.json"), most=5)
    added = []
    add = table._add
    table._add = lambda words: (added.extend(words.to_pylist()), add(words))
    for words in (["the", "cat"], ["the", "dog"], ["cat", "the"], ["a", "b", "c", "the"], ["the"]):
        ids = [table.ids[table.starts[p] : table.starts[p] + table.lengths[p]].tolist() for p in table.places(pa.array(words))]
        assert ids == [table.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert added == ["the", "cat", "dog", "a", "b", "c"]


def test_full_word_table_keeps_frequent_words(monkeypatch):
    import pyarrow as pa

    table, added = bpe_codec.WordTable(jobs.vocabulary("word_bpe_49k.json"), most=8), []
    add = table._add
    monkeypatch.setattr(table, "_add", lambda words: (added.extend(words.to_pylist()), add(words)))
    for i in range(10):
        words = ["the", *(f"word{'abcdefghij'[i]}{x}" for x in "abc"), "of"]
        places = table.places(pa.array(words))
        assert table.words.take(pa.array(places)).to_pylist() == words
        got = [table.ids[table.starts[x] : table.starts[x] + table.lengths[x]].tolist() for x in places]
        assert got == [table.tokenizer.encode(x, add_special_tokens=False).ids for x in words]
        assert len(table.words) <= 8
    assert added.count("the") == added.count("of") == 1


def test_packed_documents_keep_their_tokens(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(jobs.vocabulary("byte_bpe_50k.json").decode())
    ids = {}
    for r in sorted(jobs.pack_documents(docs).collect(), key=lambda r: r.start):
        ids[r.doc_id] = ids.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_greedy_piece_counts():
    rng = random.Random(2)
    spell = lambda most: "".join(rng.choices("abc", k=rng.randint(1, most)))
    for _ in range(30):
        starts, inner = {spell(4) for _ in range(8)}, {spell(4) for _ in range(8)}
        counter = token_counts.PieceCounter(starts, inner)
        for word in {spell(12) for _ in range(60)}:
            at = pieces = 0
            while at < len(word):
                ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in (inner if at else starts)]
                if not ends:
                    pieces = 1
                    break
                at, pieces = max(ends), pieces + 1
            assert counter.count(word) == pieces, (starts, inner, word)


def test_every_script_is_spelled_in_pieces(spark):
    pieces = packing.byte_pieces(jobs.vocabulary("byte_bpe_50k.json"))

    def greedy(word):
        left, n = b" " + word.encode(), 0
        while left:
            left, n = left[max(k for k in range(1, len(left) + 1) if left[:k] in pieces) :], n + 1
        return n

    texts = ["l'été déjà größer naïveté", "Предложение из слов", "这是一个没有空格的句子 ประโยคภาษาไทย 日本語の文 한국어", "plain words, zzxqj 12345678", " \n", None]
    rows = token_counts.count_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), list(pieces)).collect()
    assert {r.doc_id: (r.n_words, r.n_tokens) for r in rows} == {i: (len(words(t)), sum(map(greedy, words(t)))) for i, t in enumerate(texts)}


def test_plain_personal_data_matches_the_patterns():
    def brute(t):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(x) <= 255 for x in m[0].split("."))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        return sorted(found)

    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1.@-_ +29(0", k=rng.randint(1, 40)))
        assert [s for s in personal_data.plain_spans(text) if s[1] != 2] == brute(text)
    assert personal_data.plain_spans("no 4111 1111 1111 1111, nor 4111111111111112") == [(3, 2, 22)]  # a well-known test number


@pytest.mark.parametrize("text, kind, span", [  # made-up addresses and numbers
    ("to jo.doe [at] mail (dot) example dot com now", "email", "jo.doe [at] mail (dot) example dot com"),
    ("call plus one five five five one two three four five six seven ok", "phone", "plus one five five five one two three four five six seven"),
    ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ x", "email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
    ("to jo@example dot com now", "email", "jo@example dot com"),
    ("to jo{at}example.com now", "email", "jo{at}example.com"),
    ("to jo at example\u00a0dot\u00a0com now", "email", "jo at example\u00a0dot\u00a0com"),
    ("host 192 dot 168 dot 1 dot 1 is up", "ip", "192 dot 168 dot 1 dot 1"),
    ("call plus 1 555 123 4567 now", "phone", "plus 1 555 123 4567"),
    ("call +1 555 12 three 4 five 67 now", "phone", "+1 555 12 three 4 five 67"),
    ("fıve of them", None, None),
    ("he sat at night dot there", None, None),
])
def test_disguised_personal_data(spark, text, kind, span):
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find(frame).first().spans
    assert found == (f"{kind}:{text.index(span)}:{text.index(span) + len(span)}" if kind else "")
    assert personal_data.redact(frame).first().text == (text.replace(span, f"[{kind}]") if kind else text)


def test_disguise_inside_a_plain_match(spark):
    """A made-up address with a Cyrillic o, of which only the end matches plainly."""
    frame = spark.createDataFrame([(1, "to jоhn@example.com now")], "doc_id long, text string")
    found = personal_data.find(frame).first()
    assert (found.n_email, found.plain, found.spans) == (1, "email:5:19", "email:3:19,email:5:19")
    assert personal_data.redact(frame).first().text == "to [email] now"


def test_near_duplicate_lines(spark):
    line = "the quick brown fox jumps over a lazy dog near the old river bank, where it looks for something warm to eat before the night comes today"
    rows = [(1, f"{line}\nshort one"), (2, f"Other words stand in this line, as many as needed.\n{line.replace('today', 'again')}"), (3, None), (4, f"short one\n{line}\n{line}")]
    got = {r.doc_id: (r.n_lines, r.dropped) for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (2, []), 2: (2, [1]), 3: (0, []), 4: (3, [0, 1, 2])}


def test_similar_lines_are_found_as_by_brute_force():
    """Made-up lines and edited copies of them: exact similarities, and the chance that a close pair shares a band."""
    import pyarrow as pa

    rng = random.Random(2)
    parts = lambda x: {x[i : i + 5] for i in range(len(x) - 4)}
    left, right, want = [], [], []
    while len(left) < 1500:
        line = " ".join("".join(rng.choices("abcdefghiéß日", k=rng.randint(1, 9))) for _ in range(rng.randint(2, 25)))
        other = "".join(rng.choice("xyz") if rng.random() < 0.02 else c for c in line)
        if len(line) >= 5:
            a, b = parts(line), parts(other)
            left.append(line), right.append(other), want.append(len(a & b) / len(a | b))
    want = np.array(want)
    assert np.allclose(line_dedup.similarities(pa.array(left), pa.array(right)), want)
    one, two = (line_dedup.band_keys(pa.array(x))[0] for x in (left, right))
    close = want >= 0.8
    assert close.sum() > 300 and (one == two).any(1)[close].mean() > 0.98


def test_sketches_tell_unlike_lines_apart():
    """Made-up lines with one word in three replaced, or one letter changed: only the latter may be compared in full."""
    import pyarrow as pa

    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghi", k=rng.randint(3, 9)))
    lines = [[word() for _ in range(40)] for _ in range(500)]
    unlike = [[word() if i % 3 == 0 else x for i, x in enumerate(line)] for line in lines]
    edited = [[*line[:20], "xyz", *line[21:]] for line in lines]
    one, two, three = (line_dedup.band_keys(pa.array([" ".join(line) for line in x]))[1] for x in (lines, unlike, edited))
    apart = lambda x, y: np.bitwise_count(x ^ y).sum(1) > line_dedup.most_apart(0.8)
    assert apart(one, two).mean() > 0.8
    assert not apart(one, three).any()


def test_lines_that_share_a_passage_are_not_paired(spark):
    """Made-up lines that agree in two thirds of their shingles, and edited copies: only pairs that are alike are left to compare."""
    import pyarrow as pa

    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choices("abcdefghi", k=rng.randint(3, 9))) for _ in range(n))
    passage = text(40)
    lines = [f"{passage} {text(10)}" for _ in range(60)]
    lines += [line[:-9] + "xyz" + line[-6:] for line in lines[:20]] + ["aaaaaa", "aaaaaaaaa", "abcdefgh"]
    maps, sizes = line_dedup.shingle_maps(pa.array(lines))
    columns = ["node", "size", *(f"map_{i}" for i in range(line_dedup.MAP_WORDS))]
    rows = spark.createDataFrame([(i, int(n), *map(int, x)) for i, (n, x) in enumerate(zip(sizes, maps.view(np.int64)))], ", ".join(f"{c} long" for c in columns))
    one, two = (rows.toDF(*(f"{c}_{x}" for c in columns)) for x in "ab")
    left = {(r.node_a, r.node_b) for r in one.join(two, F.expr(f"node_a < node_b and {line_dedup.may_be_alike(0.8)}")).collect()}
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    assert list(sizes) == [len(x) for x in sets]
    alike = {(a, b) for b in range(len(lines)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(alike) == 21 and alike == left


def test_lines_are_compared_in_all_their_characters(spark):
    """Made-up lines: a letter changed within a word, long numbers that differ at the end, short and blank lines."""
    edited = "considerable improvements throughout several neighbouring municipalities"
    number = "reference 12345678901234567890"
    rows = [(1, f"{edited}\n{number}1111111111111111 a b c d\nOk\n\nRead  more"), (2, f"{edited.replace('several', 'sevural')}\n{number}2222222222222222 a b c d\nok\n\nread more\n好的"),
            (3, "aaaaaa\n好的\nno"), (4, "aaaaaaa\nnot")]
    got = {r.doc_id: r.dropped for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0, 2, 4], 3: [1], 4: [0]}


def test_held_out_accuracy(spark, sf001):
    docs, labels = (jobs.table(spark, sf001, name) for name in ("documents", "labels"))
    found = jobs.document_languages(spark, sf001).filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = jobs.quality_scores(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark, docs):
    none, vocabulary = docs.limit(0), jobs.vocabulary("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    assert quality_classifier.score(docs, model).filter("score between 0 and 1").count() == docs.count()
    languages = language_id.identify(docs, language_id.train(none))
    assert languages.filter("lang_pred = 'und'").count() == docs.count()
    for result in (exact_dedup.deduplicate(none), ngram_join.similar_groups(none), line_dedup.repeated_lines(none), quality_rules.apply_rules(none, labels),
                   packing.pack(packing.cut_documents(none, vocabulary), ["doc_id", "start"], {"tokens": (F.col("length"), 64)}), personal_data.find(none)):
        assert result.count() == 0
