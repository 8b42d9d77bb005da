"""The queries over the `documents` table against plain Python, hashes included, on tables with odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from storelens.llm.byte_pairs import token_round_trip
from storelens.llm.exact_duplicates import distinct_documents
from storelens.llm.line_rules import cleaned_documents
from storelens.llm.repeated_lines import deduplicated_lines
from storelens.llm.secrets import document_secrets

SPACE = " \t\n\x0b\f\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _same(found, expected):
    assert Counter(map(tuple, found.collect())) == Counter(expected)


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def documents(spark, odd_root):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd_root}/documents.parquet").collect()]


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")),
                    reason="no vocabulary file in TOKENIZER_DIR")
def test_tokens(spark, odd_root, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc, text in documents:
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((doc, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    _same(token_round_trip(spark, odd_root), expected)


def test_repeated_lines(spark, odd_root, documents):
    key = lambda line: line.strip(SPACE).translate(FOLD)
    holders = defaultdict(set)
    for doc, text in documents:
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    last = {k: max(d for d in docs if d is not None) for k, docs in holders.items() if len(k) >= 40 and len(docs) >= 5}
    expected = []
    for doc, text in documents:
        lines = text.split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    assert sum(row[2] for row in expected) > 0
    _same(deduplicated_lines(spark, odd_root), expected)


def test_line_counts(spark, odd_root, documents):
    expected = []
    for doc, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        expected.append((doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    found = cleaned_documents(spark, odd_root)
    assert found.filter("base_failed and kept").isEmpty()
    _same(found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)


def test_secrets_of_fixed_patterns(spark, odd_root, documents):
    patterns = [("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
                ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16)]
    expected = []
    for doc, text in documents:
        found = [(m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(patterns)
                 for m in re.compile(pattern, re.ASCII).finditer(text) if len(m.group(group)) >= least]
        listed = ",".join(f"{patterns[order][0]}:{start}:{end}" for start, order, end in sorted(found))
        count = Counter(order for _, order, _ in found)
        expected.append((doc, count[0], count[1], count[2], _sha(listed)))
    found = document_secrets(spark, odd_root)
    _same(found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), expected)


def test_exact_duplicates(spark, odd_root, documents):
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text)
    groups = defaultdict(list)
    for doc, text in documents:
        groups[plain(text)].append(doc)
    keep = {text: min((d for d in docs if d is not None), default=None) for text, docs in groups.items()}
    expected = [(doc, keep[t], len(groups[t]), doc == keep[t], _sha(t)) for doc, t in ((d, plain(x)) for d, x in documents)]
    _same(distinct_documents(spark, odd_root), expected)
