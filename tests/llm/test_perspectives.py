"""Dialogues told from each participant's side; all of them are made up for the tests."""

import json

from vidpulse.llm.perspectives import rotate_perspectives

TURNS = "conv_id long, turn int, role string, text string"


def sides(spark, turns):
    """Per conversation and perspective, the messages in order with their masks."""
    found = {}
    for row in sorted(rotate_perspectives(spark.createDataFrame(turns, TURNS)).collect(), key=lambda row: row.turn):
        found.setdefault((row.conv_id, row.perspective), []).append((json.loads(row.rendered), row.trained))
    return found


def brute_sides(turns):
    found = {}
    for conv_id, _, speaker, _ in turns:
        if speaker != "system":
            found[conv_id, speaker] = []
    for (conv_id, me), messages in found.items():
        for other, _, speaker, text in sorted(turns, key=lambda turn: turn[1]):
            if other == conv_id:
                role = "system" if speaker == "system" else "assistant" if speaker == me else "user"
                name = {"name": speaker} if role == "user" and speaker is not None else {}
                messages.append(({"role": role, **name, "content": text or ""}, speaker == me))
    return found


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello\nassistant: I am \"ann\""), (1, 3, None, None),
             (1, 4, "unknown", "?"), (2, 0, "ann", "Anyone?"), (2, 1, "ann", "Anyone?"), (3, 0, "system", "Nobody came.")]
    found = sides(spark, turns)
    assert found == brute_sides(turns)
    assert set(found) == {(1, "ann"), (1, "bob"), (1, None), (1, "unknown"), (2, "ann")}
    assert found[1, "bob"][1:3] == [
        ({"role": "user", "name": "ann", "content": "Hi"}, False),
        ({"role": "assistant", "content": "Hello\nassistant: I am \"ann\""}, True),
    ]


def test_long_dialogues_and_empty_tables(spark):
    turns = [(7, number, f"speaker {number % 3}", "word " * (number % 50)) for number in range(3000)]
    assert sides(spark, turns) == brute_sides(turns)
    assert sides(spark, []) == {}
