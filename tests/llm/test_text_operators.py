"""The text operators against plain Python, on small rows with NULL, empty, repeated and odd texts."""

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from foldsafe.llm import byte_bpe, exact_dedup, language_id, licenses, packing, quality, sharding, simhash
from tests.conftest import assert_same_rows, sf_dir

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards box five jolly sphinxes near quartz".split()
# Made up for these tests.
TEXTS = [None, "", " \n\t ", "One", "one", "ÉCOLE one", "École one", "École ONE", "a  b\n\n\n c \n", "x\0y\x1cz 'll",
         "Ünï ΑΣ 12 <|endoftext|> 日本語", " ".join(WORDS * 40), " ".join(WORDS * 40) + " end", " ".join(WORDS[::-1] * 900)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "here", 1.5) for i, text in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, sequence_id double")


def rows_of(df):
    return {row.doc_id: row for row in df.collect()}


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_match_a_dictionary(docs):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS * 2):
        groups[folded(text)].append(i)
    got = rows_of(exact_dedup.mark_duplicates(docs))
    assert len(got) == len(TEXTS) * 2
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert got[i] == (i, max(ids), len(ids), i == max(ids), digest)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.drop_duplicates(docs.union(docs)).count() == len(groups)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_duplicates_match_sql(spark, scale):
    assert_same_rows(exact_dedup.document_duplicates(spark, sf_dir(scale)), exact_dedup.DOCUMENT_DUPLICATES_SQL, sf_dir(scale), key=["doc_id"])


def plain_fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(code >> bit & 1 for code in codes) * 2 > len(codes))


def components(codes, bits):
    """Smallest id reachable from each id, by comparing all pairs."""
    names = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= bits and names[j] < names[i]:
                    names[i], changed = names[j], True
    return names


def test_near_duplicates_match_all_pairs(spark):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").filter("doc_id < 400").union(
        spark.createDataFrame([(1000 + i, text, None, None, None) for i, text in enumerate(TEXTS)],
                              "doc_id long, text string, lang string, source string, n_chars double"))
    codes = {row.doc_id: plain_fingerprint(row.text) for row in docs.collect()}
    names = components(codes, 4)
    got = rows_of(simhash.near_duplicates(docs))
    assert {i: (row.fingerprint, row.component_id) for i, row in got.items()} == {i: (f"{codes[i]:016x}", names[i]) for i in codes}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {row.doc_id for row in left.collect()} == set(names.values())


def test_close_links_find_all_distances_and_split_crowds(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    centre = 0x0123456789ABCDEF
    flips = [0, *[1 << b for b in range(40)], 0b11, 0xF << 60, (3 << 30) | (3 << 34), 0b111 | 1 << 50, 0x1F << 20]
    codes = {i: centre ^ flip for i, flip in enumerate(flips)} | {100: 0, 101: 0xF0, 102: 0xFFF0, 103: 0xFF0}
    rows = [(i, code - (1 << 64) if code >> 63 else code) for i, code in codes.items()]
    links = simhash.close_links(spark.createDataFrame(rows, "i long, code long").select("code"), 4)
    roots = {row.node % (1 << 64): row.root for row in simhash.connected_components(links).collect()}
    names = components(codes, 4)
    for i in codes:
        for j in codes:
            assert (names[i] == names[j]) == (i == j or roots.get(codes[i], i) == roots.get(codes[j], j)), (i, j)


def test_languages_of_held_out_documents(spark):
    got = language_id.document_languages(spark, sf_dir())
    truth = spark.read.parquet(f"{sf_dir()}/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_text_falls_into_spans(spark, docs):
    english, german = " ".join(WORDS * 5), "über die grünen Hügel gehen müde Wanderer zurück nach Süden " * 6
    greek = "το γρήγορο αλεπού πηδάει πάνω "
    taught = spark.createDataFrame([(english, "en"), (german, "de"), (greek * 5, "el"), (None, "xx"), ("x", None)], "text string, lang string")
    model = language_id.train(taught)
    [spans] = model.spans([english + ". " + german + greek])
    assert [span[0] for span in spans] == ["en", "de", "el"]
    assert spans[0][1] == 0 and abs(spans[1][1] - len(english)) < 30 and spans[-1][2] == len(english + ". " + german + greek)
    got = language_id.label_spans(docs, model).select("row.*", "lang_pred", "score").collect()
    assert len(got) == len(TEXTS) * 2
    assert all((row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or "")) for row in got)
    empty = language_id.train(taught.filter("false"))
    assert {row.lang_pred for row in language_id.label_spans(docs, empty).collect()} == {"und"}


def test_short_cut_agrees_with_the_full_path():
    import numpy as np

    random = np.random.default_rng(3)
    model = language_id.LanguageModel(["a", "b", "c"], np.zeros((1, 3)), np.ones((1, 3), bool), 6.0)
    scores = random.normal(0, 1, (4000, 3)) + np.repeat(random.choice([0.0, 2.0], (100, 3)), 40, 0)
    bounds = np.arange(0, 4001, 40)
    single, best = model._single_language(scores, bounds)
    paths = [model._viterbi(scores[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
    assert 0 < single.sum() < len(single)
    assert all(set(path) == {b} for path, b, one in zip(paths, best, single) if one)


def test_quality_of_labelled_documents(spark):
    got = quality.document_quality(spark, sf_dir())
    labels = spark.read.parquet(f"{sf_dir()}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    right = got.join(labels, "doc_id").agg(F.avg((F.col("label") == F.col("good").cast("int")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_finds_each_kind_of_junk(spark):
    text = F.col("text")
    kind = F.when(text.rlike(r"(?i)(\b\S+)( \1){4}"), "repeated word").when(text.rlike(r"!! \S+!! "), "shouting").when(
        text.rlike(r"\S \| \S+ \| \S"), "separators").when(text.rlike(r"([#&$%*])\1\1 \S+([#&$%*])\2\2"), "symbols")
    folder = sf_dir("sf0.1")  # dozens of held-out documents of each kind
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = quality.written(quality.features(docs), "quality-test")
    got = quality.score_quality(seen, quality.train(seen, labels.filter(~held_out))).select("doc_id", "good")
    junk = got.join(labels.filter(held_out & (F.col("quality") == 0)), "doc_id").join(docs.select("doc_id", kind.alias("kind")), "doc_id")
    caught = {row.kind: row.share for row in junk.filter("kind is not null").groupBy("kind").agg(F.avg((~F.col("good")).cast("int")).alias("share")).collect()}
    assert len(caught) == 4 and min(caught.values()) >= 0.9, caught


def test_page_view_holds_the_size_of_the_source(spark):
    rows = [(1, "x", "en", "big"), (2, "y", "en", "big"), (3, None, None, "small"), (4, "z", "en", None)]
    seen = quality.features(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), keep="*")
    assert {row.doc_id: round(math.expm1(row.page[-1])) for row in seen.collect()} == {1: 2, 2: 2, 3: 1, 4: 0}
    assert seen.select("row.*").columns == ["doc_id", "text", "lang", "source"]


def test_quality_without_labels_keeps_everything(spark, docs):
    docs = docs.withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    seen = quality.features(docs, keep="*")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    got = quality.score_quality(seen, quality.train(seen, labels))
    assert got.filter("good").count() == len(TEXTS) * 2
    assert got.select("row.*").columns == docs.columns


def test_bpe_matches_the_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    ids = rows_of(byte_bpe.encode_texts(docs, path))
    back = rows_of(byte_bpe.round_trip(docs, path))
    for i, text in enumerate(TEXTS * 2):
        wanted = plain.encode_ordinary(text or "")
        assert ids[i].ids == wanted
        line = " ".join(map(str, wanted)).encode()
        assert back[i][1:] == (len(wanted), hashlib.sha256(line).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_bpe_merges_repeated_letters_from_the_left():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    words = ["a" * n for n in range(1, 40)] + ["ha" * n for n in range(1, 20)] + ["=" * 77, "that" * 9 + "t"]
    ids, starts = byte_bpe.MergeReplay(ranks).encode([word.encode() for word in words])
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [plain.encode_ordinary(word) for word in words]


def test_licences_of_whole_texts_and_lines(spark):
    changed = licenses.MIT_TEXT.replace("<year> <owner>", "2021 somebody").upper().replace("SUBLICENSE", "SUBLICENCE").replace(" ", "  ")
    rows = [(1, changed), (2, "Some words.\nLicensed under the Apache License, Version 2.0.\nMore."), (3, None), (4, ""),
            (5, "this software is released under the MIT licence!"), (6, "Licensed under the Apache License, Version 2.0 but changed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: (row.licenses, row.whole_text) for row in licenses.scan_licences(docs, licenses.known_licences(spark)).collect()}
    assert got == {1: (["MIT"], True), 2: (["Apache-2.0"], False), 3: ([], False), 4: ([], False), 5: (["MIT"], True), 6: ([], False)}


def test_whole_licences_are_found(spark):
    texts = licenses.full_texts()
    assert {"Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
            "LGPL-3.0", "CC0-1.0", "CC-BY-SA-4.0"} == {name for name, _ in texts}
    rows = [(i, "Copyright (c) 2021 somebody\n\n" + text.replace(" ", "  ").replace("[yyyy] [name of copyright owner]", "2021 somebody"))
            for i, (_, text) in enumerate(texts)]
    got = rows_of(licenses.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licences(spark)))
    assert all(got[i].whole_text and name in got[i].licenses for i, (name, _) in enumerate(texts))


def test_shards_keep_copies_together_and_sizes_near(spark, docs):
    big = spark.read.parquet(f"{sf_dir()}/documents.parquet").select("doc_id", "text")
    got = sharding.shard_documents(big).toPandas()
    texts = {row.doc_id: row.text for row in big.collect()}
    assert len(got) == len(texts)
    assert all(size == len(texts[i].encode()) + 1 and crc == zlib.crc32(texts[i].encode()) for i, size, crc in zip(got.doc_id, got["size"], got.text_crc32))
    assert got.assign(text=got.doc_id.map(texts)).groupby("text").shard.nunique().max() == 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 16 and sums.max() - sums.min() <= 0.01 * sums.mean()
    assert sharding.shard_documents(docs).count() == len(TEXTS) * 2
    assert sharding.shard_documents(docs.filter("false")).count() == 0


def test_balance_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 16)
    parts = spark.range(400).select(F.col("id").cast("string").alias("item"), F.array(
        *[F.pmod(F.xxhash64("id"), F.lit(1000)) if i == 0 else F.lit(0).cast("long") for i in range(4)]).alias("sums"))
    got = sharding.balance(parts, 4).join(parts, "item").toPandas()
    sums = got.assign(shard=got.places.str[0], size=got.sums.str[0]).groupby("shard")["size"].sum()
    assert len(got) == 400 and sums.max() - sums.min() <= 0.01 * sums.mean()


def test_a_batch_is_split_in_parts_of_bounded_size():
    coder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", *[" ".join(WORDS) * 10_000] * 12, "日本語 one"]
    sizes, split = [], coder.split_usual
    coder.split_usual = lambda part: sizes.append(part.nbytes) or split(part)
    got = list(coder.encode(pa.array(texts)))
    assert max(sizes) < 7e6 and len(got) == len(texts)
    for text, ids in zip(texts[:3] + texts[-1:], got[:3] + got[-1:]):
        assert ids.tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_tile_documents_and_sequences(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    got = packing.pack_documents(docs, capacity=64, with_ids=True).toPandas()
    for i, text in enumerate(TEXTS * 2):
        mine = got[got.doc_id == i].sort_values("piece")
        wanted = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for ids in mine.ids for x in ids] == wanted
        assert mine.start.tolist() == list(range(0, len(wanted), 64)) and mine.piece.tolist() == list(range(len(mine)))
        assert mine.ids_crc32.tolist() == [zlib.crc32(b"".join(int(x).to_bytes(4, "little") for x in ids)) for ids in mine.ids]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 64) + 1


def test_genetic_search_beats_best_fit():
    sizes = [700 + i % 37 for i in range(1500)] + [600] * 700 + [50] * 30
    start = packing._best_fit(sizes, [], list(range(len(sizes))), 2048)
    best = packing.evolve(sizes, [], 2048, 1)[0]
    assert len(best) <= len(start)
    assert sorted(item for _, items in best for item in items) == list(range(len(sizes)))
    assert all(load == sum(sizes[i] for i in items) <= 2048 for load, items in best)


def test_blocks_share_their_least_filled_sequences(spark, monkeypatch):
    """25 blocks of short pieces would each leave a sequence half empty; together they leave two at most."""
    monkeypatch.setattr(packing, "BLOCK_PIECES", 60)
    rows = [(i, 1 + i * 37 % 20) for i in range(1500)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, length long").repartition(3), capacity=100).toPandas()
    assert sorted(zip(got.doc_id, got.length)) == rows
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 100
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 100) + 2


def test_unique_text_under_a_shared_id_stays(spark):
    """Made-up rows: id 5 names a near copy of id 1 and a text of its own."""
    rows = [(1, " ".join(WORDS * 40)), (5, " ".join(WORDS * 40) + " end"), (5, " ".join(WORDS[::-1] * 30)), (None, " ".join(WORDS * 40))]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, left.collect())) == sorted(str(row) for row in spark.createDataFrame([rows[0], rows[2], rows[3]], "doc_id long, text string").collect())
