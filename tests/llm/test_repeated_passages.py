import numpy as np

from feedlens.llm.repeated_passages import (
    dealt_strings,
    minimised,
    plan_buckets,
    remove_repeated_passages,
    repeated_spans,
    repeated_windows,
    super_kmers,
)


def brute_force(documents, width):
    first = {}
    for doc, text in documents:
        words = (text or "").encode().split()
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            first[key] = min(first.get(key, doc), doc)
    for doc, text in documents:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < doc:
                gone.update(range(i, i + width))
        yield doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_super_kmers_cover_every_window_once():
    hashes = np.random.default_rng(5).integers(0, 1 << 60, 200).astype(np.uint64)
    windows = []
    for minimiser, start, size in zip(*super_kmers(hashes, 13)):
        for w in range(start, start + size - 12):
            assert hashes[w : w + 13].min() == minimiser
            windows.append(w)
    assert windows == list(range(188))


def test_words_with_equal_keys_are_told_apart():
    codes = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3], np.uint32)
    place, string = repeated_windows(codes, np.array([5, 6, 7]), np.array([3, 3, 3]), 3)
    assert (place.tolist(), string.tolist()) == ([6], [2])


def test_same_removals_as_brute_force(documents_of, invented_texts):
    documents = [(i * 3 % 131, t) for i, t in enumerate(invented_texts)]
    rows = remove_repeated_passages(documents_of(documents), 13).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in rows) == sorted(brute_force(documents, 13))
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed_spans) for r in rows)


def test_rows_without_an_id_lose_nothing(documents_of):
    text = " ".join(f"w{i}" for i in range(20))
    rows = remove_repeated_passages(documents_of([(None, text), (None, text), (4, text), (9, text), (9, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (0, 0), (4, 0), (9, 20), (9, 20)]
    assert remove_repeated_passages(documents_of([])).count() == 0


def test_a_frequent_word_does_not_fill_a_bucket():
    hashes = np.random.default_rng(6).integers(1 << 20, 1 << 63, 20_000).astype(np.uint64)
    hashes[::10] = 1  # a frequent word with the smallest hash
    _, counts = np.unique(minimised(hashes, 13)[0], return_counts=True)
    assert counts.max() < 0.01 * counts.sum()


def test_windows_of_a_hot_minimiser_are_dealt_one_by_one(documents_of):
    # Made-up texts: one run of three words, in ever new surroundings.
    texts = [" ".join(f"a{i}_{j} b{i}_{j} c{i}_{j} the same run" for j in range(30)) for i in range(300)]
    buckets, hot = plan_buckets(documents_of(enumerate(texts)), 13, 8, one_in=1)
    assert buckets == 8 and len(hot) > 0
    hashes = np.random.default_rng(7).integers(0, 1 << 60, 200).astype(np.uint64)
    keys, first, length = minimised(hashes, 13)
    split = dealt_strings(hashes, 13, keys[::2])
    windows = [w for start, size in zip(*split[1:]) for w in range(start, start + size - 12)]
    assert sorted(windows) == list(range(188)) and len(split[0]) > len(keys)
    rows = remove_repeated_passages(documents_of(enumerate([*texts, texts[5]]))).collect()
    assert [(r.doc_id, r.n_removed) for r in rows if r.n_removed] == [(300, 180)]


def test_more_buckets_than_partitions_find_the_same(documents_of, invented_texts):
    documents = documents_of(enumerate(invented_texts * 3))
    buckets, _ = plan_buckets(documents, 13, 8, one_in=1, bucket_windows=200)
    assert buckets > 80 and buckets % 8 == 0
    few, many = (sorted(map(tuple, repeated_spans(documents, bucket_windows=n).collect())) for n in (1 << 21, 4))
    assert few and few == many
