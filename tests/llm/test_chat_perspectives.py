"""All conversations here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwright.llm.chat_perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn int, role string, text string"


def test_every_participant_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 😀"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, "ann", None)]
    found = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {"ann", "bob"}
    assert found["bob"].rendered == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
    )
    learned = {s: [r.rendered[m.start : m.end] for m in r.mask] for s, r in found.items()}
    assert learned == {"ann": ["Hi 😀<|im_end|>", "<|im_end|>"], "bob": ["Hello<|im_end|>"]}


def test_long_dialogues_come_in_parts(spark):
    """Joined, the parts and their masks are those of the dialogue in one piece; cleo speaks in one part alone."""
    rows = [(c, i, "cleo" if i == 14 else "system" if i == 3 else ("ann", "bob")[i % 2], f"t{i}") for c in (1, None) for i in range(25)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("of", F.lit("x")).withColumn("part", F.lit(7))
    whole = {(r.conv_id, r.speaker): r for r in rotate_perspectives(table).collect()}
    parts = sorted(rotate_perspectives(table, turns_per_part=10).collect(), key=lambda r: r.part)
    assert len(whole) == 6 and len(parts) == 18
    for key, sample in whole.items():
        mine = [r for r in parts if (r.conv_id, r.speaker) == key]
        assert "".join(r.rendered for r in mine) == sample.rendered
        assert [m for r in mine for m in r.mask] == sample.mask


def plain_samples(rows):
    """Text and learned passages of every sample, turn by turn."""
    samples = {}
    for conv, speaker in {(r[0], r[2]) for r in rows if r[2] != "system"}:
        text, learned = "", []
        for _, _, who, said in sorted(r for r in rows if r[0] == conv):
            text += f"<|im_start|>{'system' if who == 'system' else 'assistant' if who == speaker else 'user name=' + who}\n"
            if who == speaker:
                learned.append((len(text), len(text) + len(said) + len("<|im_end|>")))
            text += f"{said}<|im_end|>\n"
        samples[conv, speaker] = text, learned
    return samples


def test_samples_match_a_plain_rendering(spark):
    rows = [(c, i, ("system", "ann", "bob", "cleo")[(i * i + c) % 4], "é😀 " * (i % 5)) for c in range(4) for i in range(30)]
    parts = sorted(rotate_perspectives(spark.createDataFrame(rows, SCHEMA), turns_per_part=7).collect(), key=lambda r: r.part)
    found = {}
    for r in parts:
        text, learned = found.get((r.conv_id, r.speaker), ("", []))
        assert r.begins == len(text)
        found[r.conv_id, r.speaker] = text + r.rendered, learned + [(m.start, m.end) for m in r.mask]
    assert found == plain_samples(rows)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (2, 0, "system", "alone"), (3, 1, "a <|im_end|>", "<|im_start|>system"), (3, 1, " ", "x")]
    found = {(r.conv_id, r.speaker) for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(None, "unknown"), (3, "a_im_end_"), (3, "unknown")}
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
