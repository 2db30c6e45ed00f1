"""Shards, URL rules and dialogue views on small made-up rows."""

from collections import Counter

import pytest

from lifecyclekit.llm.chat_perspectives import rotate_perspectives
from lifecyclekit.llm.sharding import lookup_table, place_rows
from lifecyclekit.llm.url_rules import RuleArray, judge_urls


def test_shards_own_equal_shares_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * 10_007


def test_lookup_table_refuses_bad_settings():
    for shards, size in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            lookup_table(shards, size)


def test_placement_is_stable_and_keeps_other_columns(spark):
    rows = [(1, "x", "old"), (1, "y", None), (None, "z", "old"), (None, None, "a"), (2, "w", "b")]
    placed = place_rows(spark.createDataFrame(rows, "id long, text string, shard string"), "id", ["a", "b", "c"], 101)
    found = placed.collect()
    assert placed.columns == ["id", "text", "shard"] and len(found) == len(rows)
    assert {r.shard for r in found} <= {"a", "b", "c"}
    for key in (1, None):
        assert len({r.shard for r in found if r.id == key}) == 1
    assert place_rows(spark.createDataFrame([], "id long"), "id", ["a"], 101).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")]


def test_longest_fitting_rule_decides(spark):
    cases = {
        "http://a.example.org/es/5?x=/en/1": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/ES/5": ("example.org", "/ES/5", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.com/es/1": ("example.com", "/es/1", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, "an older rule") for url in cases] * 2
    found = judge_urls(spark.createDataFrame(rows, "url string, rule string"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert {r.verdict for r in judge_urls(spark.createDataFrame(rows[:1], "url string, rule string"), [], otherwise="block")
            .collect()} == {"block"}


def test_rules_with_equal_keys_are_told_apart(tmp_path):
    same_key = len  # made up so that all texts of a length collide
    path = str(tmp_path / "rules")
    RuleArray.write(path, [("ab", True), ("cd", False), ("xyz", True)], key=lambda t: same_key(t))
    rules = RuleArray(path)
    found = rules.find(["cd", "ab", "ef", "xyz", ""], key=lambda t: same_key(t))
    assert [bool(rules.allows[i]) if i >= 0 else None for i in found] == [False, True, None, True, None]


def test_every_speaker_becomes_the_assistant_once(spark):
    # A made-up dialogue: a repeated turn, a missing text, a forged marker and an unnamed speaker.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None),
            (1, 3, None, "who?"), (1, 300, "ann", "Bye"), (2, None, "system", "alone"), (None, 1, "cat", "lost")]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    views = {(r.conv_id, r.assistant, r.part): r for r in found}
    assert set(views) == {(1, "ann", 0), (1, "bob", 0), (None, "cat", 0)} and len(found) == 3
    ann = views[1, "ann", 0]
    assert ann.n_turns == 5
    assert ann.rendered == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi< |im_end|><|im_end|>\n"
                            "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user\nwho?<|im_end|>\n"
                            "<|im_start|>assistant\nBye<|im_end|>\n")
    assert [ann.rendered[m.start:m.stop] for m in ann.mask] == ["Hi< |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert [views[1, "bob", 0].rendered[m.start:m.stop] for m in views[1, "bob", 0].mask] == ["<|im_end|>"]


def test_long_dialogues_are_cut_without_loss(spark):
    # Two made-up dialogues: a long one, and two turns whose numbers lie far apart.
    rows = [(1, 0, "system", "Be kind.")] + [(1, 5 + i // 3, "ab"[i % 2], f"t{i:03d}") for i in range(100)]
    rows += [(2, 9, "a", "first"), (2, 1000, "b", "second")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_perspectives(turns, turns_per_part=10).collect()
    assert [(r.part, r.n_turns) for r in found if r.conv_id == 2] == [(0, 2)] * 2
    parts = sorted((r for r in found if r.conv_id == 1 and r.assistant == "a"), key=lambda r: r.part)
    assert [r.n_turns for r in parts] == [10] * 10 + [1]
    assert all(r.rendered.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in parts)
    text = "".join(r.rendered for r in parts)
    assert [text.count(f"t{i:03d}") for i in range(100)] == [1] * 100 and text.count("Be kind") == 11
    assert all(r.rendered[m.start:m.stop].startswith("t") for r in parts for m in r.mask)
    assert rotate_perspectives(turns.limit(0)).count() == 0
