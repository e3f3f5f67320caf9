"""Per-text operators and joins against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import io
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm import bpe_stream, languages, mixing, quality, sharding, similar_texts, similar_vectors, token_counts, urls, warc
from txnrisk.llm.bpe_tables import tokenizer_file
from txnrisk.llm.words import word_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï cödé 中文 😀", "<|endoftext|> a<|endoftext|>b", "a\n  b's 12", "x" * 5000 + " y", "a b c\n" * 40,
             "\x1c \x85z", "to be or not to be or not to be", "中" * 3000 + "。" + "字" * 10]


def _texts(n: int = 60, seed: int = 3) -> list[str | None]:
    draw = random.Random(seed)
    texts = [" ".join(draw.choice("red blue green tall small cat dog ran sat far".split()) for _ in range(draw.randint(1, 60))) for _ in range(n)]
    near = [t + " end" for t in texts[:20]] + [t.upper() for t in texts[:5]]
    return [*texts, *near, *texts[:10], *ODD_TEXTS]


def _frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_quality_counts_match_a_plain_count(spark):
    texts = _texts()
    got = {r.doc_id: r for r in quality.quality_report(_frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want, text
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_good_texts_keep_their_columns(spark):
    rows = _frame(spark, [" ".join(f"w{i}" for i in range(80)), "short", None]).withColumn("n_words", F.lit("own"))
    kept = quality.keep_good_texts(rows)
    assert kept.columns == rows.columns and [tuple(r)[0] for r in kept.collect()] == [0]


def test_tokens_equal_the_library(spark):
    texts = _texts(10)
    wide, byte = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    plain, other = Tokenizer.from_str(wide), Tokenizer.from_str(byte)
    counts = {r.doc_id: r for r in token_counts.token_counts(_frame(spark, texts), wide).collect()}
    coded = {r.doc_id: r for r in bpe_stream.roundtrip_digests(_frame(spark, texts), byte).collect()}
    for i, text in enumerate(t or "" for t in texts):
        assert counts[i].n_tokens == len(plain.encode(text, add_special_tokens=False).ids), text[:50]
        ids = np.array(other.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert coded[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest(), text[:50]
        assert coded[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    back = bpe_stream.decoded(bpe_stream.encoded(_frame(spark, texts), byte), byte)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_tokens_do_not_depend_on_the_blocks():
    encoder = bpe_stream.StreamingEncoder(tokenizer_file("byte_bpe_50k.json"))
    draw = random.Random(1)
    for text in [*filter(None, ODD_TEXTS), "neighbourhood" * 900, "ab" * 9000]:
        whole = b"".join(encoder.encode([text]))
        cuts = [0, *sorted(draw.randint(0, len(text)) for _ in range(5)), len(text)]
        assert b"".join(encoder.encode(text[a:b] for a, b in itertools.pairwise(cuts))) == whole


def test_languages_of_unseen_texts(spark):
    parts = {"aa": "ka ro mi tel".split(), "bb": "sch ung ver eit".split(), "cc": "ción ado lla que".split()}
    draw = random.Random(9)
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(12))
    rows = [(i, lang, make(lang)) for i, lang in enumerate([*parts] * 40)] + [(900, "aa", None), (901, None, "12 !?"), (902, "bb", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = languages.fit_languages(docs, "text", "lang", F.col("doc_id") % 4 != 2, F.xxhash64("doc_id"), characters=2000)
    got = languages.with_language(docs, model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in got) and len(got) == len(rows)
    assert languages.keep_known_languages(docs, model).count() == 120
    nothing = languages.fit_languages(docs.limit(0), "text", "lang", F.lit(True), F.xxhash64("doc_id"))
    assert {r.lang_pred for r in languages.with_language(docs, nothing).collect()} == {"und"}


def test_every_language_is_learned_from_distinct_texts(spark):
    """One text far beyond the bound, many copies and a text without letters leave no language out."""
    long = " ".join(f"ka{'ro' * (i % 5)}mi" for i in range(20_000))
    rows = [("aa", long), *[("aa", f"karo telmi {'ro' * i}") for i in range(1, 20)], *[("bb", "schung verung")] * 300,
            *[("bb", f"ver{'eit' * i} ung") for i in range(1, 30)], ("cc", "12 !?"), ("cc", "adolla")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string").repartition(3)
    for seed in range(3):
        by = F.xxhash64("text", F.lit(seed))
        assert languages.fit_languages(docs, "text", "lang", F.lit(True), by, 600).languages == ["aa", "bb", "cc"]
        texts = languages.learning_texts(docs, "text", "lang", F.lit(True), by, 600)
        assert sorted(texts) == ["aa", "bb", "cc"] and texts["cc"] == ["adolla"]
        assert all(len(x) == len(set(x)) and max(map(len, x)) <= 600 for x in texts.values())
        assert all(sum(map(len, texts[x])) >= 600 > sum(map(len, texts[x][:-1])) for x in ("aa", "bb"))


def test_only_texts_in_learned_languages_are_kept(spark):
    """Texts in a language without labels and random letters go, also where a wrong label put them among the learned."""
    parts = {"aa": "ka ro mi tel".split(), "bb": "sch ung ver eit".split(), "zz": "ywu qop xaj fiz".split(), "junk": "abcdefghijklmnopqrstuvwxyz"}
    draw = random.Random(4)
    make = lambda kind: " ".join("".join(draw.choices(parts[kind], k=8 if kind == "junk" else 3)) for _ in range(60))
    kinds = ["aa", "bb"] * 40 + ["zz", "junk"] * 10
    rows = [(i, kind if kind in ("aa", "bb") else "aa" if i % 5 == 0 else None, make(kind)) for i, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    model = languages.fit_languages(docs, "text", "lang", F.lit(True), F.xxhash64("text"))
    kept = languages.keep_known_languages(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(80))


def _groups(n: int, linked) -> list[int]:
    root = list(range(n))
    for i, j in itertools.combinations(range(n), 2):
        if linked(i, j) and root[i] != root[j]:
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return root


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 512), (2, 60, 4)])
def test_similar_texts_match_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(similar_texts, "TILE", tile)
    texts = _texts(30)

    def shingles(text):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [shingles(t) for t in texts]
    want = _groups(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0)
    got = {r.doc_id: r for r in similar_texts.text_components(_frame(spark, texts), "doc_id", "text", words, percent).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == list(zip(map(len, sets), want, strict=True))
    if tile == 512:
        rows = _frame(spark, texts).withColumn("code", F.lit("own column"))
        kept = similar_texts.one_text_of_each(rows, "doc_id", "text", words, percent)
        assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


@pytest.mark.parametrize("percent", [50, 80, 90, 95, 100])
def test_heads_of_similar_sets_share_enough(percent):
    """For all sizes, the tokens that a head may hold alone are fewer than the filter removes a set for."""
    head, needed = similar_texts._head, similar_texts._needed
    for a, b in itertools.product(range(1, 150), repeat=2):
        common = -(-percent * (a + b) // (100 + percent))
        if common <= min(a, b):
            found = min(head(a, percent) - (a - common), head(b, percent) - (b - common))
            assert head(a, percent) - found < a - needed(a, percent) + 1


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE", 16)
    draw = np.random.default_rng(2)
    base = draw.normal(size=(25, 32)).astype(np.float32)
    vectors = [*base, *(base[:15] + draw.normal(size=(15, 32)) * 0.3).astype(np.float32), *base[:4], *(base[0] + draw.normal(size=(20, 32)) * 0.2)]
    rows = [[float(x) for x in v] for v in vectors]
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    frame = spark.createDataFrame([*enumerate(rows + odd)], "vec_id long, embedding array<float>")
    unit = np.array([np.float32(r).astype(float) for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = _groups(len(rows), lambda i, j: near[i, j]) + list(range(len(rows), len(rows) + len(odd)))
    links = [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    got = {r.vec_id: r for r in similar_vectors.vector_links(frame, "vec_id", "embedding").collect()}
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(root))] == [
        (n, r, r == i) for i, (n, r) in enumerate(zip(links, root, strict=True))]


def test_long_vectors_are_compared_in_few_blocks():
    assert [len(similar_vectors.block_bounds(size)) - 1 for size in (1, 16, 32, 64, 768)] == [1, 1, 2, 2, 2]


def test_near_vectors_are_found_once(monkeypatch):
    monkeypatch.setattr(similar_vectors, "STRIPE", 7)
    left, right = np.random.default_rng(5).normal(size=(2, 40, 3))
    for other in (None, right):
        far = np.square(left[:, None] - (left if other is None else other)).sum(axis=2)
        want = [(i, j) for i, j in np.argwhere(far <= 1.5) if other is not None or i < j]
        found = [pair for x, y in similar_vectors._near_pairs(left, other, 1.5) for pair in zip(x, y, strict=True)]
        assert sorted(found) == want


def test_vectors_are_handed_to_many_tiles_in_small_batches(monkeypatch):
    monkeypatch.setattr(similar_vectors, "SLICE", 100)
    keys = np.random.default_rng(3).normal(size=(50, 2)) * 0.2
    columns = {"id": pa.array(range(50)), "copies": pa.array([1] * 50), "size": pa.array([32] * 50, pa.int32()),
               "vector": pa.array([bytes(256)] * 50), "keys": pa.array(keys.tolist())}
    cuts = {(32, b): np.linspace(-0.5, 0.5, 40) for b in range(2)}
    found = list(similar_vectors._in_tiles(pa.RecordBatch.from_pydict(columns), cuts, 0.2))
    assert max(part.num_rows for part in found) <= 100 < sum(part.num_rows for part in found)
    rows = pa.Table.from_batches(found).to_pylist()
    edges, reach = [-np.inf, *cuts[32, 0], np.inf], 0.1**0.5 + similar_vectors.ROUNDING
    for block in range(2):
        for i, key in enumerate(keys[:, block]):
            own = next(t for t in range(41) if edges[t] <= key < edges[t + 1])
            met = [t for t in range(41) if edges[t] <= edges[own + 1] + reach and edges[t + 1] > edges[own] - reach]
            got = [(r["i"], r["j"]) for r in rows if (r["id"], r["block"]) == (i, block)]
            assert got == [(min(own, t), max(own, t)) for t in met]


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a", "x" * 1200), (2, "http://b\r\nX: y", "x" * 1200), (3, None, "é" * 700), (4, "http://d", None), (5, "http://e", ""), (6, "u", "same"), (7, "u", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.record_key: r for r in warc.read_archives(warc.write_archives(frame, "page_id", "url", "html"), payloads=True).collect()}
    for key, _, html in pages:
        body, row = (html or "").encode(), got[str(key)]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "2") if key == 1 else ("response", None))
        assert bytes(row.payload) == (b"" if key == 1 else body)
    assert warc.read_archives(warc.write_archives(frame.limit(0), "page_id", "url", "html")).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 64, 1000])
def test_archives_may_be_cut_anywhere_into_pieces(monkeypatch, piece):
    monkeypatch.setattr(warc, "READ_BYTES", piece)
    pages = [b"", b"a", b"\r\n\r\n", "Ünï".encode() * 50, bytes(range(256)) * 9]
    archive = b"".join(warc.page_record(str(i), None, page, None, "2024-01-01T00:00:00Z") for i, page in enumerate(pages))
    assert [r["payload"] for r in warc.read_records(io.BytesIO(archive), payloads=True)] == pages


def test_a_damaged_archive_is_refused():
    good = warc.page_record("1", "http://a", b"body " * 100, None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    wrong = warc.record("response", {"WARC-Payload-Digest": "sha1:AAAA", "Content-Type": "text/html"}, b"body")
    for bad in (good[:-20], wrong):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(bad)))


def test_url_rules_and_trees(spark):
    rules = [urls.Rule("allow", "com", "/"), urls.Rule("block", "bad.com", "/x/"), urls.Rule("allow", "www.bad.com", "/x/")]
    draw = random.Random(4)
    name = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    spam = [f"http://{name(4)}{draw.randint(1000, 9999)}-{draw.randint(1000, 9999)}.info/{name(3)}?a=1&b=2&c=3" for _ in range(150)]
    fine = [f"https://{name(7)}.org/{name(5)}" for _ in range(150)]
    rows = [(i, u, (int(u in spam) if i % 3 else None)) for i, u in enumerate(spam + fine)]
    rows += [(900, "http://A.bad.COM/x/1", None), (901, "http://www.bad.com/x/", None), (902, "http://bad.com", None), (903, None, None), (904, "no host", None)]
    got = {r.id: r for r in urls.judge_urls(spark.createDataFrame(rows, "id long, url string, blocked int"), "url", rules, labels="blocked").collect()}
    unseen = [got[i].verdict == ("block" if i < 150 else "allow") for i in range(0, 300, 3)]
    assert np.mean(unseen) > 0.95
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(900, 905)] == [
        ("a.bad.com", "/x/1", "bad.com/x/"), ("www.bad.com", "/x/", "www.bad.com/x/"), ("bad.com", "", None), ("", "", None), ("", "", None)]


def test_the_curve_moves_one_cell_at_a_time(spark):
    bits, dims = 2, 3
    cells = spark.range(1 << bits * dims).select(*[F.expr(f"cast((id div {1 << bits * i}) % {1 << bits} as int)").alias(f"c{i}") for i in range(dims)])
    rows = cells.withColumn("at", sharding.hilbert_index([F.col(f"c{i}") for i in range(dims)], bits)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(len(rows)))
    assert all(sum(abs(a[i] - b[i]) for i in range(dims)) == 1 for a, b in itertools.pairwise(rows))


def test_shards_differ_by_one_row_at_most(spark):
    rows = [(i % 7 if i % 5 else None, None if i % 11 == 0 else "hot" if i % 3 else f"s{i}", i) for i in range(101)]
    frame = spark.createDataFrame(rows, "size int, source string, id long")
    got = sharding.hilbert_shards(frame, ["size", "source"], ["id"], shards=8).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(8)]
    assert sorted(map(len, slots)) == [12] * 3 + [13] * 5 and all(s == list(range(len(s))) for s in slots)
    assert sharding.hilbert_shards(frame.limit(0), ["size", "source"], ["id"]).count() == 0


def test_sources_reach_their_targets(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 5}" if i % 7 else None, i % 13) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long").withColumn("draw", mixing.draw("id", "source"))
    got = mixing.copies(sizes, mixing.mixture(sizes), "source", F.col("draw")).collect()
    total, taken, target = {}, {}, {}
    for r in got:
        total[r.source] = total.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r._copies
        target[r.source] = r._target
        assert 0 <= r._copies <= 2
    weights = dict(zip(sorted(total, key=lambda s: (s is None, s or "")), itertools.cycle((5, 2, 1))))
    low, high = 0.0, 1e9
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(2 * total[s], middle * weights[s]) for s in total) < 1.5 * sum(total.values()) else (low, middle)
    for s in total:
        assert target[s] == pytest.approx(min(2 * total[s], low * weights[s])) and abs(taken[s] - target[s]) <= 13
    assert mixing.mixed_documents(_frame(spark, ODD_TEXTS).withColumn("source", F.lit("a")), "doc_id", "source", "text").columns == ["doc_id", "text", "source"]


def test_word_counts():
    assert word_counts(pa.array(ODD_TEXTS)).tolist() == [len(WORD.findall(t or "")) for t in ODD_TEXTS]


def test_a_rare_label_of_urls_is_learned(spark):
    """Eight blocked URLs among 20,000 are in a sample of 400, which stands for all."""
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2500 == 7, F.concat(F.lit("http://a-b-c-d.biz/?x=1&y=2&z="), "id")).otherwise(F.concat(F.lit("http://good.org/p/"), "id")).alias("url"),
        (F.col("id") % 2500 == 7).cast("double").alias("label"))
    sample = urls.label_sample(rows.withColumns({"host": urls.url_host(F.col("url")), "path": urls.url_path(F.col("url"))}), 400).collect()
    assert sum(r.label for r in sample) == 8 and 300 < len(sample) < 500
    assert abs(sum(r.weight for r in sample) - 20_000) < 4_000
    judged = urls.judge_urls(rows, "url", [], labels="label", labelled=400)
    assert judged.where((F.col("verdict") == "block") != (F.col("label") == 1)).count() == 0


def test_shards_follow_whole_values_of_long_names(spark):
    # Made-up sources that differ only after a long common beginning.
    rows = [(i, f"crawl-of-the-web-{2000 + i % 16}") for i in range(1600)]
    got = sharding.hilbert_shards(spark.createDataFrame(rows, "id long, source string"), ["source"], ["id"], shards=16).collect()
    assert all(len({r.source for r in got if r.shard == s}) == 1 for s in range(16))


def test_numbers_that_look_like_letters_are_no_language(spark):
    texts = ["the cat sat on the mat", "½ ² Ⅷ 12", "le chat dort", None, "½ cat"]
    model = languages.fit_languages(_frame(spark, texts[:1]).withColumn("lang", F.lit("en")), "text", "lang", F.lit(True), F.xxhash64("text"))
    found = languages.with_language(_frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "und", "en", "und", "en"]


def test_columns_named_like_results_do_no_harm(spark):
    rows = _frame(spark, ["a b c d", "e f", None]).withColumns(
        {"source": F.lit("s"), "threshold": F.lit(7), "n_tokens": F.lit("own"), "copies": F.lit(1)})
    mixed = mixing.mixed_documents(rows, "doc_id", "source", "text")
    assert mixed.columns == rows.columns and {r.threshold for r in mixed.collect()} == {7}
    encoded = bpe_stream.roundtrip_digests(rows, tokenizer_file("byte_bpe_50k.json"))
    assert dict(encoded.dtypes)["n_tokens"] == "bigint" and len(encoded.columns) == len(set(encoded.columns))
