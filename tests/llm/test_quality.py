import re
from collections import Counter

from cutpoint.llm import quality

SPACE = r"[\x20\x09-\x0D]"


def brute_force(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, covered, seen, duplicates = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 5))
    for line in text.split("\n"):
        if re.sub(SPACE, "", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


def test_measurements_equal_brute_force(documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    entries = quality.ledger(documents).collect()
    assert len(entries) == len(texts)
    for r in entries:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.doc_id])
        base = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert (r.failed_rules & quality.policy_mask("base") != 0) == base


def test_policy_and_ablations_agree_with_the_ledger(documents):
    entries = quality.ledger(documents)
    bits = [r.failed_rules for r in entries.collect()]
    kept = quality.keep_passing(documents, "v2")
    assert kept.columns == documents.columns
    assert kept.count() == sum(b & quality.policy_mask("v2") == 0 for b in bits)
    for r in quality.ablations(entries, "v2").collect():
        bit = 1 << [name for name, _ in quality.RULES].index(r.rule)
        assert r.n_failed == sum(b & bit != 0 for b in bits)
        assert r.n_failed_alone == sum(b == bit for b in bits)
        assert r.n_kept_without == sum(b & ~bit == 0 for b in bits)
    assert {r.n_failed for r in quality.ablations(entries.limit(0), "v2").collect()} == {0}
