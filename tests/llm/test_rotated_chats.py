"""Dialogues from every participant's side, compared with a plain rendering."""

from feedlake.llm.rotated_chats import CONTEXT_TURNS, TURNS_PER_PART, rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def render(turns, perspective):
    text, masks = "", []
    for speaker, words in turns:
        role = "system" if speaker == "system" else "assistant" if speaker == perspective else f"user name={speaker}"
        text += f"<|im_start|>{role}\n"
        start = len(text)
        text += f"{words}<|im_end|>\n"
        if speaker == perspective:
            masks.append((start, len(text)))
    return text, masks


def samples(spark, rows):
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    return {(r.conv_id, r.part, r.perspective): (r.text, [tuple(m) for m in r.mask]) for r in got}, len(got)


def test_three_people(spark):
    # A made-up conversation.
    turns = [("system", "Be kind."), ("ana", "Hi é!"), ("bo", ""), ("cy", "🙂 ok"), ("ana", "Bye")]
    rows = [(1, i, s, t, "clash") for i, (s, t) in enumerate(turns)]
    got, n = samples(spark, rows[::-1] + rows[:2])  # out of order, two rows repeated
    assert n == 3
    assert got == {(1, 0, p): render(turns, p) for p in ("ana", "bo", "cy")}


def test_odd_rows(spark):
    rows = [(2, 0, "system", "Only rules.", ""), (3, 0, None, None, ""), (3, None, "ana", "lost", ""),
            (None, 0, "bo", "x", ""), (None, 1, "cy", "y", "")]
    got, n = samples(spark, rows)
    assert got[(2, 0, None)] == render([("system", "Only rules.")], None)
    assert got[(3, 0, "unknown")] == render([("unknown", "")], "unknown")
    assert got[(3, None, "ana")] == render([("ana", "lost")], "ana")
    assert n == 1 + 2 * 2 + 2
    assert samples(spark, [])[1] == 0


def test_long_conversation_in_parts(spark):
    turns = [("ab"[i % 2], f"t{i}") for i in range(2 * TURNS_PER_PART)]
    got, n = samples(spark, [(1, i, s, t, "") for i, (s, t) in enumerate(turns)])
    assert n == 4
    assert got[(1, 0, "a")] == render(turns[:TURNS_PER_PART], "a")
    text, mask = got[(1, 1, "a")]
    whole, all_masks = render(turns[TURNS_PER_PART - CONTEXT_TURNS:], "a")
    assert (text, mask) == (whole, all_masks[CONTEXT_TURNS // 2:])
