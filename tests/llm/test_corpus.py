"""Corpus operators on small odd tables, against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vacupan.llm import (
    exact_dedup, mixing, near_dedup, personal_data, pieces, quality, scoring, sharding,
    token_counts, token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# `size`, `id`, `row` and `label` clash with names that the operators use.
SCHEMA = "doc_id long, text string, source string, size string, id string, row int, label int"


def _texts() -> list[str | None]:
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 200))) for _ in range(12)]
    near = [text + " one more word" for text in base[:6]]
    long = " ".join(rng.choices(vocabulary, k=20_000))
    return [None, "", " \t\n", "x", "X", "a\n\na\nb a b a b a", "two  spaces ", *base, *base[:4],
            *near, long, long + " end", "é ñ 漢字 \U0001f600", "<|endoftext|> is text"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, [None, "a", "b"][i % 3], "s", "i", 1, 2) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def _by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def _definition(folder, name):
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_mix_reaches_its_targets(docs, texts):
    got = _by_id(mixing.mix_sources(docs, [5, 2, 1], budget=1.5))
    sizes = Counter()
    for i, text in texts.items():
        assert got[i].size == len(WORD.findall(text or ""))
        sizes[got[i].source] += got[i].size
    weights = dict(zip(["a", "b", None], [5, 2, 1]))
    target, full = {}, set()
    while len(full) < 3:  # share again what sources at their limit leave over
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rate = left / sum(w for s, w in weights.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else rate * w for s, w in weights.items()}
        over = {s for s in weights if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    for source in sizes:
        own = [r for r in got.values() if r.source == source]
        assert all(r.target == pytest.approx(target[source]) for r in own)
        assert abs(sum(r.taken for r in own) - target[source]) <= max(r.size for r in own)
        assert all(r.taken <= 2 * r.size for r in own)


def test_quality_statistics_match_a_plain_version(docs, texts):
    got = _by_id(quality.quality_report(docs))
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_frequent_line_is_removed_and_depleted_texts_go(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60 + 17 * i)) for i in range(30)]
    rows = [(i, text + "\nShare this page", "host") for i, text in enumerate(own)]
    rows += [(100, "\n".join([" ".join(f"q{k}" for k in range(50)), "short"]), "host")]
    got = _by_id(quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].removed_lines == [1] and got[i].kept for i in range(30))
    assert got[100].removed_lines == [] and got[100].kept


def test_different_documents_of_equal_length_count_each(spark):
    def prose(name, count):
        return " ".join(f"{name}x{k}" for k in range(count))
    notice, story = prose("notice", 90), prose("story", 100)
    rows = [(i, f"{prose(f'a{i}', 60)}\nShare this page", "one") for i in range(40)]
    rows += [(100 + i, f"{notice}\n{prose(f'b{i}', 8)}", "two") for i in range(40)]
    # Near copies of one page: its own lines stay.
    rows += [(1000 + i, f"{story}\nits own last line\n{prose('more', 50)} changed{i}", "three") for i in range(300)]
    got = _by_id(quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].removed_lines == [1] and got[i].kept for i in range(40))
    assert all(got[100 + i].removed_lines == [0] and not got[100 + i].kept for i in range(40))
    assert all(got[1000 + i].removed_lines == [] and got[1000 + i].kept for i in range(300))


def test_pages_that_share_several_long_lines_lose_them(spark):
    def prose(name, count):
        return " ".join(f"{name}x{k}" for k in range(count))
    shared = [prose(name, 50) for name in ("menu", "terms", "cookies")]
    rows = [(i, "\n".join([*shared, prose(f"page{i}", 60)]), "one") for i in range(1000)]
    # Near copies of one page, each with other words changed in other lines.
    page = [[f"l{k}w{j}" for j in range(12)] for k in range(20)]
    rng = random.Random(6)
    for i in range(300):
        copy = [list(line) for line in page]
        for edit in range(3):
            copy[rng.randrange(20)][rng.randrange(12)] = f"new{i}e{edit}"
        rows.append((2000 + i, "\n".join(map(" ".join, copy)), "two"))
    got = _by_id(quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].removed_lines == [0, 1, 2] for i in range(1000))
    assert all(got[2000 + i].removed_lines == [] and got[2000 + i].kept for i in range(300))


def test_repeated_words_of_a_very_long_text(spark):
    text = " ".join([*map(str, range(400_000)), "17", "18", "19"])
    row = quality.quality_report(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert (row.n_words, row.n_repeat_words) == (400_003, 6)


def test_shards_are_even_and_gapless(docs, texts):
    got = _by_id(sharding.size_shards(docs, 3))
    for i, text in texts.items():
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
    for shard in {r.shard for r in got.values()}:
        slots = sorted(r.slot for r in got.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_exact_copies(docs, texts):
    got = _by_id(exact_dedup.exact_duplicates(docs))
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    for ids in groups.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))


def test_repeated_row_is_kept_once(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    got = exact_dedup.exact_duplicates(rows).collect()
    assert sorted((r.doc_id, r.kept) for r in got) == [(1, False), (1, True), (2, True)]


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_golomb_round_trip(bits):
    gaps = np.random.default_rng(1).integers(0, 1 << bits + 2, 1000)
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(gaps, bits), 1000, bits) == gaps).all()


def test_near_copies_match_all_pairs(docs, texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = {i: shingles(text) for i, text in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = _by_id(near_dedup.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(sets[i]), least[i]) for i in sets}


def test_large_group_in_blocks_finds_the_same_links(docs, monkeypatch):
    whole = {i: r.component_id for i, r in _by_id(near_dedup.near_duplicates(docs)).items()}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 150)
    assert {i: r.component_id for i, r in _by_id(near_dedup.near_duplicates(docs)).items()} == whole


def test_a_task_gets_two_blocks_of_a_large_group(spark, tmp_path, monkeypatch):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(i, f"{text} end{i}") for i in range(60)]
    compare, folder = near_dedup.may_link, str(tmp_path)

    def watched(part):
        with open(f"{folder}/{part['group'][0]}-{part['block'][0]}-{part['id'].sum()}", "w") as file:
            file.write(str(part["size"].sum()))
        return compare(part)

    monkeypatch.setattr(near_dedup, "may_link", watched)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    got = _by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    held = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert {r.component_id for r in got.values()} == {0}
    assert held and max(held) < 4000 < 60 * 97


def test_token_counts_equal_the_library(docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer
    definition = _definition(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    got = _by_id(token_counts.count_tokens(docs, definition, limit=100))
    for i, text in texts.items():
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        fits = (text or "")[:got[i].fitting_chars]
        assert (got[i].n_tokens, got[i].over_limit) == (count, count > 100)
        assert len(library.encode(fits, add_special_tokens=False).ids) <= 100
        assert count > 100 or fits == (text or "")


@pytest.mark.parametrize("limit", [0, 1, 7, 40])
def test_longest_fitting_prefix_equals_a_search_of_all(spark, tokenizer_dir, limit):
    from tokenizers import Tokenizer
    definition = _definition(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    rng = random.Random(limit)
    texts = ["", " ", "東京都の天気は晴れです。" * 9, "one\ntwo\tthree\n\n" * 12, "unbelievably" * 20,
             "a  b   " * 30, "x<|endoftext|>y" * 9, "Ünïcödé\u0301 ÅNGSTRÖM 👩‍👩‍👧" * 5,
             *["".join(rng.choices("abcdeinst .,'1é東", k=150)) for _ in range(12)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(token_counts.count_tokens(docs, definition, limit))
    for i, text in enumerate(texts):
        want = max(end for end in range(len(text) + 1) if len(
            library.encode(text[:end], add_special_tokens=False).ids) <= limit)
        assert got[i].fitting_chars == want, (i, text)


def test_token_files_round_trip(docs, texts, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer
    definition = _definition(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), definition, end_id=0)
    got, start = _by_id(token_files.read_token_files(files)), 0
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_piece_ids_equal_the_library_also_in_chunks(docs, texts, tokenizer_dir, monkeypatch):
    import sentencepiece
    model = pieces.read_model(tokenizer_dir)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    monkeypatch.setattr(pieces, "CHUNK_CHARS", 200)
    got = _by_id(pieces.encode_pieces(docs, model))
    assert all(got[i]["ids"] == library.encode(text or "") for i, text in texts.items())
    assert all(r.round_trip for r in got.values())


def test_scores_are_probabilities_and_base_is_exact(docs, texts):
    got = _by_id(scoring.score_texts(docs, F.col("doc_id") % 4 == 0))
    tokens = {i: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for i, t in texts.items()}
    seen = Counter(word for i, own in tokens.items() if i % 4 for word in own)
    scale = sum(seen.values()) + len(seen) + 1
    for i, own in tokens.items():
        base = sum(math.log10((seen[word] + 1) / scale) for word in own)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(seen[w] > 0 for w in own))
        if all(seen[word] for word in own):  # each word counts for at least half its share
            assert got[i].score >= sum(math.log10(seen[w] / seen.total() / 2) for w in own) - 1e-6


def test_score_is_the_same_when_words_are_joined(docs, monkeypatch):
    fold = F.col("doc_id") % 4 == 0
    sent = {i: r.score for i, r in _by_id(scoring.score_texts(docs, fold)).items()}
    monkeypatch.setattr(scoring, "COMMON_WORDS", 5)
    joined = {i: r.score for i, r in _by_id(scoring.score_texts(docs, fold)).items()}
    assert joined == pytest.approx(sent)


def test_next_bytes_add_up_to_one():
    import pandas as pd
    rows = [(0, 0, 97, 60), (0, 0, 98, 40), (1, 97, 97, 55), (1, 97, 98, 1), (1, 98, 97, 3), (1, 98, 98, 37)]
    tree = scoring.SuffixTree(pd.DataFrame(rows, columns=["depth", "context", "next", "count"]))
    assert len(tree.log10) == 3
    assert np.allclose((10.0 ** tree.log10).sum(axis=1), 1, atol=1e-4)


def test_personal_data_and_a_disclosing_name(spark):
    # Made up for the test: no such person, address, card or number exists.
    rows = [(i, f"{'pad ' * i}note{i} ask Zorblatt at zed@made-up.example now{i}") for i in range(4)]
    rows += [(i, f"plain text number {'x' * i}") for i in range(10, 60)]
    rows += [(90, "4111 1111 1111 1111 00 and 10.0.0.256 or 10.0.0.7, +1 (555) 010-0000"), (91, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = _by_id(personal_data.find_personal_data(frame, with_text=True))
    assert all("term:" in got[i].spans and "Zorblatt" not in got[i].clean_text for i in range(4))
    assert all(got[i].spans == "" for i in range(10, 60))
    assert (got[90].n_ip, got[90].n_phone, got[91].spans) == (1, 1, "")


def test_copies_do_not_hide_a_disclosing_name(spark):
    # Made up for the test: no such person or address exists.
    rows = [(i, f"{'pad ' * i}note{i} ask Zorblatt at zed@made-up.example now{i}") for i in range(4)]
    rows += [(100 + i, rows[0][1]) for i in range(200)]
    rows += [(1000 + i, f"plain text number {'x' * i}") for i in range(200)]
    got = _by_id(personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), with_text=True))
    assert all("Zorblatt" not in got[i].clean_text for i in (*range(4), *range(100, 300)))


@pytest.mark.parametrize("name, written", [
    ("Зорблат", "Зорблат"), ("José", "José"), ("Zorblatt", "Zorblatt's"), ("Ann", "Ann"), ("李雷", "李雷")])
def test_names_in_any_script_and_length(spark, name, written):
    # Made up for the test: no such person or address exists.
    rows = [(i, f"{'pad ' * i}note{i} ask {written} at zed@made-up.example now{i}") for i in range(4)]
    rows += [(i, f"plain text number {'x' * i}") for i in range(10, 60)]
    got = _by_id(personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), with_text=True))
    assert all(name not in got[i].clean_text for i in range(4))


def test_empty_table_gives_no_rows(spark, docs, tokenizer_dir, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    words, ids = (_definition(tokenizer_dir, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    results = [
        mixing.mix_sources(none, [1], 1.5), quality.quality_report(none), sharding.size_shards(none, 4),
        exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none),
        token_counts.count_tokens(none, words, 10), pieces.encode_pieces(none, pieces.read_model()),
        token_files.read_token_files(token_files.write_token_files(none, str(tmp_path / "e"), ids, 0)),
        scoring.score_texts(none, F.lit(False)), personal_data.find_personal_data(none)]
    assert [df.count() for df in results] == [0] * 10
