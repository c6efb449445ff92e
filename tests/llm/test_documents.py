"""Document operators against brute force, exact round trips and made-up rows."""

from __future__ import annotations

import base64
import json
import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from flightlab.llm.language import fit_languages, predict_languages
from flightlab.llm.lines import drop_boilerplate
from flightlab.llm.mixing import plan_mix, source_targets, take_mix
from flightlab.llm.near_duplicates import drop_near_duplicates, estimate_similarity, near_duplicates, registers
from flightlab.llm.passages import COVER, PERIOD, remove_repeated_passages
from flightlab.llm.secrets import find_secrets, secret_spans
from flightlab.llm.sharding import assign_shards, write_shards
from flightlab.llm.tokenizer import Tokenizer, decode_ids, encode_texts, read_model
from flightlab.llm.words import word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, size long, low string"


def table(spark, rows):
    """Documents with two extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, lang, source, -1, "x") for i, text, lang, source in rows], SCHEMA)


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_rows():
    text = " ".join(words(1, 80))
    return [(1, text, "en", "a"), (1, text, "en", "a"), (None, text, None, None), (2, None, "en", "a"), (3, "", "fr", "b"),
            (4, " \n\t ", None, "b"), (5, "one two", "en", None), (6, "x" * 5000, "en", "a"), (7, text + " tail", "en", "a"),
            (8, " ".join(words(2, 60_000)), "fr", "b")]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_word_hashes_depend_on_the_word_alone():
    long = b"z" * 3000
    texts = [b"a bb\x0bcc", b"", b"cc\ta", long + b" " + long, b"  " + b"w " * 700_000]
    hashes, first = word_hashes(texts)
    assert np.diff(first).tolist() == [3, 0, 2, 2, 700_000]
    assert hashes[0] == hashes[4] and hashes[2] == hashes[3] and hashes[5] == hashes[6]
    assert len(set(hashes[7:].tolist())) == 1


@pytest.mark.parametrize("window", [25, 35])
def test_repeated_passages_match_brute_force(spark, odd_rows, window):
    shared = words(3, 50)
    rows = odd_rows + [(100 + i, " ".join(words(50 + i, 7 * i) + shared[i:i + 30 + i] + words(80 + i, 9)), "en", "a") for i in range(12)]
    got = {r["text_key"]: r for r in remove_repeated_passages(table(spark, rows), window=window).collect()}
    texts = [(r[1] or "").split() for r in rows]
    seen: dict[tuple, int] = {}
    for text in texts:
        for i in range(len(text) - window + 1):
            seen[tuple(text[i:i + window])] = seen.get(tuple(text[i:i + window]), 0) + 1
    expected = set()
    for text in texts:
        gone = set()
        for i in range(len(text) - window + 1):
            if seen[tuple(text[i:i + window])] > 1:
                gone.update(range(i, i + window))
        expected.add((len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)))
    assert {(r["n_words"], r["n_removed"], r["kept"]) for r in got.values()} == expected
    assert any(removed for _, removed, _ in expected)


def near_rows(odd_rows):
    base = words(9, 200)
    edited = []
    for i in range(30):
        draw, text = random.Random(i), list(base)
        for at in draw.sample(range(200), i // 3):
            text[at] = f"edit{i}x{at}"
        edited.append((1000 + i, " ".join(text), "en", "a"))
    return odd_rows + edited


def components(rows, shingle, threshold):
    sets = []
    for row in rows:
        w = (row[1] or "").lower().split()
        sets.append({tuple(w[i:i + shingle]) for i in range(len(w) - shingle + 1)} if len(w) >= shingle else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and len(a & b) >= threshold * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return sets, root


def test_near_duplicates_match_brute_force(spark, odd_rows):
    rows = near_rows(odd_rows)
    sets, root = components(rows, 3, 0.85)
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = sorted((str(row[0]), len(s), str(least[r] if s else row[0])) for row, s, r in zip(rows, sets, root))
    got = near_duplicates(table(spark, rows), shingle=3, threshold=0.85).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in got) == expected
    kept = drop_near_duplicates(table(spark, rows), shingle=3, threshold=0.85)
    assert kept.columns == SCHEMA.replace(",", "").split()[::2]
    assert kept.count() == len({r for r, s in zip(root, sets) if s}) + sum(not s for s in sets)


def test_registers_merge_and_estimate():
    draw = np.random.default_rng(3)
    a, b = (draw.integers(0, 2**63, 3000, dtype=np.uint64) for _ in range(2))
    x, y = np.concatenate((a, b[:300])), np.concatenate((a[300:], b[:300]))
    r_x, r_y = registers(x, 2000), registers(y, 2000)
    assert (np.maximum(r_x, r_y) == registers(np.union1d(x, y), 2000)).all()
    estimate = estimate_similarity(r_x[None], r_y[None], np.array([len(x)]), np.array([len(y)]))[0]
    assert abs(estimate - len(y) / len(x)) < 0.03


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    learned = fit_languages(docs.where("doc_id % 4 != 1"))
    found = predict_languages(docs.where("doc_id % 4 = 1"), learned).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98


def test_a_filter_on_the_language_predicts_no_text_twice(spark, odd_rows):
    docs = table(spark, odd_rows)
    known = predict_languages(docs, fit_languages(docs)).where("lang_pred != 'und'").select("doc_id", "lang_pred")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_languages_of_odd_rows(spark, odd_rows):
    docs = table(spark, odd_rows)
    found = predict_languages(docs, fit_languages(docs)).collect()
    assert all((r["lang_pred"] == "und" and r["score"] == 0) == (not (r["text"] or "").strip()) for r in found)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in predict_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_tokens_match_the_library(spark, odd_rows, model):
    rows = odd_rows + [(20, "Grüße  ▁ an\nalle 😀 \0 ﬁ", None, None)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in decode_ids(encode_texts(table(spark, rows), model), model).collect():
        text = row["text"] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == library.decode(row["ids"])
        assert not row["ends"] or (row["ends"][-1] == len(text.encode()) and row["starts"][1:] == row["ends"][:-1])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_map_keeps_places(model, rule, squeeze):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    changed = proto.SerializeToString()
    ours, library = Tokenizer(changed), sentencepiece.SentencePieceProcessor(model_proto=changed)
    for text in ["", "  ﬁne  ① ａｂ ", "é ä́", "¨ x", "㍿ ½ ™", "a​b­c", "ab　　"]:
        pieces = library.encode(text, return_type="proto").pieces
        ids, starts, ends = ours.encode(text)
        assert list(zip(ids.tolist(), starts.tolist(), ends.tolist())) == [(p.id, p.begin, p.end) for p in pieces]


def test_boilerplate_goes_per_site(spark):
    rows = [(i, f"menu\nline {i}\n\n  menu \nend", None, "a") for i in range(12)] + [(20, "menu\nonly", None, "b"), (21, None, None, "a")]
    got = {r["doc_id"]: r for r in drop_boilerplate(table(spark, rows), "source").collect()}
    assert got[3]["text"] == "line 3\n" and got[3]["n_dropped"] == 3
    assert got[20]["text"] == "menu\nonly" and got[21]["text"] is None and len(got) == len(rows)


def test_boilerplate_on_one_page_in_ten_goes(spark):
    copied = "a page\nwith many copies"
    rows = [(i, f"line {i}\nsaid on {i // 3}" + "\nmenu" * (i % 10 == 0), None, "a") for i in range(200)] + [(900 + i, copied, None, "a") for i in range(30)]
    got = {r["doc_id"]: r for r in drop_boilerplate(table(spark, rows), "source").collect()}
    assert {i for i, r in got.items() if r["n_dropped"]} == set(range(0, 200, 10))
    assert got[10]["text"] == "line 10\nsaid on 3" and got[11]["text"] == "line 11\nsaid on 3" and got[900]["text"] == copied


def test_boilerplate_of_small_sites_goes(spark):
    rows = [(10 * n + i, f"menu\nline {i}", None, f"site {n}") for n in (4, 5, 9) for i in range(n)]
    got = {r["doc_id"]: r["n_dropped"] for r in drop_boilerplate(table(spark, rows), "source").collect()}
    assert got == {10 * n + i: int(n >= 5) for n in (4, 5, 9) for i in range(n)}


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), ("c", 1000, 3), ("d", 0, 1)], "source string, source_size long, weight int")
    got = {r["source"]: r["target"] for r in source_targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, "c": 780, "d": 0})


def test_mix_takes_documents_at_their_rate(spark, odd_rows):
    rows = odd_rows + [(1000 + i, "w " * 10, None, "abc"[i % 3]) for i in range(3000)]
    planned = plan_mix(table(spark, rows)).collect()
    assert len(planned) == len(rows) and all(r["copies"] <= 3 for r in planned)
    own = [r for r in planned if r["source"] == "c"]
    assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.1)
    assert take_mix(table(spark, rows)).count() == sum(r["copies"] for r in planned)


def test_mix_draws_documents_without_an_id_one_by_one(spark):
    rows = [(None, f"text {i}", None, "a") for i in range(1000)] + [(None, f"text {i}", None, "b") for i in range(1000)]
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    planned = plan_mix(table(spark, rows), weights).where("source = 'a'").collect()
    assert sum(r["copies"] for r in planned) == pytest.approx(500, rel=0.15)


def test_shards_match_the_mixture(spark, odd_rows, tmp_path):
    rows = odd_rows + [(1000 + i, "t", None, "ab"[i % 4 == 0]) for i in range(997)]
    narrow = table(spark, rows).select("doc_id", "source", "low")
    got = assign_shards(narrow, 7).collect()
    by = {s: [r for r in got if r["shard"] == s] for s in range(7)}
    assert len(got) == len(rows) and max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert all(sorted(r["slot"] for r in x) == list(range(len(x))) for x in by.values())
    shares = [sum(r["source"] == "b" for r in x) for x in by.values()]
    assert max(shares) - min(shares) <= 2
    few = table(spark, rows[-50:])
    write_shards(few, assign_shards(few.select("doc_id", "source"), 3), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 50


def test_secrets_are_confirmed_by_structure(spark):
    """The keys and tokens are made up for the test: right structure, meaningless content."""
    number = b"\x02\x01\x05"
    body = b"\x02\x01\x00" + number * 20
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2ln"
    plain = base64.b64encode(bytes(range(60))).decode()
    text = f"é {key} and {token} and {plain} AKIA{'X' * 14} PassWord: '{'q' * 12}' pſecret=abcdefghijklmn {'0f' * 8}"
    kinds = [k for k, _, _ in secret_spans(text)]
    assert kinds == ["key", "token", "access", "assign", "hex"]
    assert text[slice(*secret_spans(text)[0][1:])] == key
    docs = table(spark, [(1, text, None, None), (2, None, None, None), (None, "", None, None)])
    assert {r["doc_id"]: len(r["spans"]) for r in find_secrets(docs).collect()} == {1: 5, 2: 0, None: 0}


@pytest.mark.parametrize("long_numbers", [1, 2])
@pytest.mark.parametrize("gap", ["\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    "])
def test_keys_on_several_lines(gap, long_numbers):
    """The keys are made up for the test: with one long number they fill their last line without padding, with two
    the last line is two letters and padding."""
    body = b"\x02\x01\x00" + b"\x02\x01\x05" * 28 + b"\x02\x02\x05\x05" * long_numbers
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    written = gap.join(key[i:i + 64] for i in range(0, len(key), 64))
    for after in ("-----END", "words follow"):
        text = f"-----BEGIN-----{gap}{written}{gap}{after}"
        assert [text[a:b] for kind, a, b in secret_spans(text) if kind == "key"] == [written]


def test_empty_tables(spark, model):
    none = table(spark, [])
    for result in (remove_repeated_passages(none), near_duplicates(none), drop_near_duplicates(none), take_mix(none), drop_boilerplate(none, "source"),
                   assign_shards(none.select("doc_id", "source"), 3), find_secrets(none), encode_texts(none, model),
                   predict_languages(none, fit_languages(none))):
        assert result.count() == 0


def test_lines_of_carriage_return_texts(spark):
    """Made-up pages with line ends of both kinds: blank lines stay, and a menu counts whatever ends its line."""
    pages = [(i, f"menu{end}\n{end}\nstory {i}{end}\nend {i}", "a") for i in range(12) for end in ["\r" if i % 2 else ""]]
    got = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"), "source", ratio=0.6).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.split("\n", 1)[1] for i, t, _ in pages}
    assert {r.n_dropped for r in got} == {1}


def test_columns_named_like_helpers_stay(spark):
    """Extra columns with names that the operators use themselves; texts are made up."""
    names = ["boilerplate", "page", "kept", "_site", "target", "size", "source_size", "copies", "_source", "_rate", "doc", "_row",
             "_keeper", "_copies", "_doc"]
    rows = [(i, " ".join(words(i // 2, 40)), "s", *range(len(names))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    extra = lambda df: {tuple(r[n] for n in names) for r in df.collect()}
    assert extra(drop_boilerplate(docs, "source")) == extra(take_mix(docs)) == extra(drop_near_duplicates(docs)) == {tuple(range(len(names)))}
    assert drop_near_duplicates(docs).count() == 10 and plan_mix(docs).select("size").distinct().first()[0] == 40


def test_one_pass_encodes_and_decodes(spark, model):
    """Ids and decoded texts of one pass are those of the library, whatever the size of the word cache."""
    texts = ["", None, "Hello  world", " lead", "a\u00a0b \U0001f600 ?", " ".join(words(5, 4000))]
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, model, places=False, decoded="again").collect():
        ids = plain.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.again == plain.decode(ids) and len(row) == 4
    small = Tokenizer(model)
    small.words.size = 10**9
    for text in filter(None, texts):
        assert small.encode(text)[0].tolist() == plain.encode(text)
