import hashlib
import random
import zlib

from hypothesis import given
from hypothesis import strategies as st

from cutpoint.llm import chat, sharding, toxicity

TEMPLATE = chat.Template()
PIECES = st.lists(st.sampled_from([*TEMPLATE.control, "\\", "<", "[", "|", "s>", "/INST]", "\n", "%", "%0A", "a", "é"]), max_size=12).map("".join)


@given(PIECES, PIECES)
def test_turns_read_back_and_hold_no_marker(role, text):
    segments = TEMPLATE.segments(role, text)
    assert TEMPLATE.parse(segments) == (role, text, text if role == "assistant" else "")
    assert not any(c in segments[1][0] for c in TEMPLATE.control)


def test_conversations(spark):
    # Made-up turns, some out of order, repeated or missing.
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (2, None, None, None), (None, 3, "system", "x"), (3, 0, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.read_conversations(chat.format_conversations(turns))).collect()}
    assert {k: (r.n_turns, r.n_out_of_order) for k, r in found.items()} == {1: (2, 0), 2: (3, 3), None: (1, 0), 3: (1, 0)}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("user\nhi\nassistant\n</s>[INST] ok\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (13, sha("</s>[INST] ok"))
    assert found[2].turns_sha256 == sha("\n\nassistant\nfirst\nassistant\nfirst\n") and found[2].loss_sha256 == sha("firstfirst")
    assert chat.conversation_digests(chat.read_conversations(chat.format_conversations(turns.limit(0)))).count() == 0


def test_shards_are_contiguous_and_near_equal(spark, documents):
    rng = random.Random(1)
    texts = {i: rng.choice([None, "", "é" * rng.randrange(300), "same text"]) for i in range(2000)}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, shard int").repartition(5)
    rows = sorted(sharding.assign_shards(docs, 7).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == list(range(2000))
    sizes, slots = [0] * 7, [0] * 7
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.slot) == (len(raw) + 8, zlib.crc32(raw), slots[r.shard])
        sizes[r.shard] += r.size
        slots[r.shard] += 1
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)
    assert sharding.assign_shards(docs.limit(0), 7).count() == 0
    assert sharding.assign_shards(documents, 3).count() == documents.count()


def test_toxicity_on_held_out_rows(spark):
    # Made-up words of two languages stand for insults.
    rng = random.Random(2)
    clean = lambda: " ".join("".join(rng.choices("aeioulmn", k=rng.randrange(2, 7))) for _ in range(rng.randrange(5, 120)))
    insults = [["zorka", "vrips", "quazz", "xylot"], ["wekk" + s for s in ("en", "ung", "lich", "heit")]]
    rows = []
    for i in range(1500):
        toxic = i % 6 == 0
        rows.append((i, clean() + (" " + " ".join(rng.sample(rng.choice(insults), 3)).title() if toxic else ""), int(toxic)))
    table = spark.createDataFrame([*rows, (-1, None, 0), (-2, "", None)], "doc_id long, text string, toxic int")
    docs = table.drop("toxic")
    model = toxicity.fit(docs, table.select("doc_id", "toxic").where("doc_id % 5 != 0"))
    scored = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.scores("text", model).alias("score")).collect()}
    held_out = [(scored[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert scored[-1] < 0.5 and scored[-2] == scored[-1]
    unlabelled = toxicity.fit(docs, table.limit(0))
    assert docs.where(toxicity.scores("text", unlabelled) < 0.5).count() == docs.count()
