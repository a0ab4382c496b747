"""Token counts, token files and piece encoding against the tokenizer libraries."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ticketlake.llm import blocks, segmentation, token_counts, token_files, word_ids


def test_counts_equal_the_library(docs, rows, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[i] == (len((text or "").encode()), n, n > 1024), text
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_files_give_the_ids_back_in_document_order(spark, docs, rows, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs.where("doc_id is not null"), path, str(tmp_path / "ids"))
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for i, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_words_are_split_once(tokenizer_dir, monkeypatch):
    text = open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8").read()
    library, words = word_ids.WordIds(text).tokenizer, word_ids.PieceIds(word_ids.WordIds(text))
    asked, encode = [], words.words.encode
    monkeypatch.setattr(words.words, "encode", lambda new: asked.append(sorted(new)) or encode(new))

    def ids_of(content):
        batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [content]})
        (block,) = blocks.blocks([batch])
        return token_files.encode_block(words, block, None)[0].tolist()

    for content in (" two two words once", " two once <|endoftext|> two", " two 'tis 'tis words", " two 'tis"):
        assert ids_of(content) == library.encode(content, add_special_tokens=False).ids
    assert ["two" in new for new in asked] == [True, False, False, False] and asked[3] == []
    words.forget()
    assert ids_of("two words") == library.encode("two words", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 239, 240, 241, 3000])
@pytest.mark.parametrize("top", [1, 2, 300, 49_408, 1 << 40])
def test_packing_is_reversible(size, top):
    ids = np.random.default_rng(size).integers(0, top, size).astype(np.uint64)
    words, offsets = token_files.pack(ids)
    assert (token_files.unpack(words, offsets, size) == ids).all()


def test_search_returns_the_best_segmentations(docs, rows, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    lattice = segmentation.Lattice(open(path, "rb").read())
    word = " thereon"
    every = []
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, last = [], 0
        for at in [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]:
            parts.append(word[last:at])
            last = at
        if all(p in lattice.pieces for p in parts):
            every.append(sum(lattice.pieces[p][0] for p in parts))
    best = lattice.paths(word, 10)
    assert np.allclose([s for s, _ in best], sorted(every, reverse=True)[:10])
    found = {r.doc_id: r for r in segmentation.encode_documents(docs, path).collect()}
    for i, text in rows:
        assert found[i].round_trip and lattice.decode(found[i].ids) == (text or "")
        if text and len(text) < 2000:  # the parts' paths together are as good as the whole lattice's
            assert [s for s, _ in lattice.paths(" " + text, 2)] == pytest.approx(
                [s for s in (found[i].score, found[i].runner_up) if s is not None])
    assert segmentation.encode_documents(no_docs, path).count() == 0


def test_the_best_segmentations_of_texts(spark, docs, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    lattice = segmentation.Lattice(open(path, "rb").read())
    # every pair of paths of the two words, the best first
    text = "thereon thereon"
    one = lattice.paths(" thereon", 200)
    every = sorted((-(a + b), tuple(x + y)) for a, x in one for b, y in one)
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100, text)], "doc_id bigint, text string"))
    found = {r.doc_id: r.segmentations for r in segmentation.segmentations(table, path, 9).collect()}
    assert np.allclose([-s.score for s in found[100]], [e[0] for e in every[:9]])
    assert len({tuple(s.ids) for s in found[100]}) == 9 and all(lattice.decode(s.ids) == text for s in found[100])
    best = {r.doc_id: r for r in segmentation.encode_documents(table, path).collect()}
    for i, text in rows:
        assert found[i][0].ids == best[i].ids and found[i][0].score == pytest.approx(best[i].score)
        assert len(found[i]) == 1 or found[i][1].score == pytest.approx(best[i].runner_up)


def test_encoding_returns_further_segmentations(spark, docs, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    lattice = segmentation.Lattice(open(path, "rb").read())

    def changed(ids, changes):
        for c in reversed(changes):
            ids = ids[:c.start] + c.ids + ids[c.stop:]
        return ids

    found = {r.doc_id: r for r in segmentation.encode_documents(docs, path, 7).collect()}
    for i, text in rows:
        ways = [(found[i].score, found[i].ids)] + [(o.score, changed(found[i].ids, o.changes)) for o in found[i].others]
        assert len({tuple(ids) for _, ids in ways}) == len(ways)
        assert all(lattice.decode(ids) == (text or "") for _, ids in ways)
        if text and len(text) < 2000:
            assert [s for s, _ in ways] == pytest.approx([s for s, _ in lattice.paths(" " + text, 7)])


def test_short_parts_are_searched_together(tokenizer_dir, monkeypatch):
    lattice = segmentation.Lattice(open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb").read())
    # words made up for this test, some with characters that are no piece
    rng, letters = np.random.default_rng(7), list("aehinorst é\x00\x7fß日𝄞")
    words = ["".join(rng.choice(letters, size)).encode() for size in range(1, 60) for _ in range(20)]
    words += [b"a" * size for size in (63, 64, 65, 900)] + ["日".encode(), b"\x00", b" "]
    asked, word = [], lattice.word
    monkeypatch.setattr(lattice, "word", lambda w: asked.append(w) or word(w))
    ids, counts, scores, losses = lattice.best_words(words)
    assert asked == [w for w in words if len(w) > segmentation.LONG]
    ends = np.cumsum(counts)
    for i, w in enumerate(words):
        assert (tuple(ids[ends[i] - counts[i]:ends[i]]), scores[i], losses[i]) == word(w), w
    assert [len(found) for found in lattice.best_words([])] == [0, 0, 0, 0]


def test_decoding_gives_the_texts_back(docs, rows, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    found = segmentation.decode_documents(segmentation.encode_documents(docs, path), path)
    assert {r.doc_id: r.text for r in found.collect() if r.doc_id is not None} == {i: t or "" for i, t in rows}
