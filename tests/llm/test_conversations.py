"""Chat formatting and repair against plain Python, on turns made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from pulsefold.llm import chats, repair
from pulsefold.llm.repair import BLOCK

SCHEMA = "conv_id long, turn long, role string, text string, block string"


def made_up_turns():
    """Invented turns: control strings spelled out, nulls, odd roles, copies, and one very long conversation."""
    rng = random.Random(5)
    spelled = ["</s>", "[INST] ok [/INST]", r"<\/s>", r"[\\/INST]", "[[INST]]", "<", "[", "\\", "é</s>ü", "[ROLE] x[/ROLE] y</s>"]
    texts = [None, "", " ", "Yes.", "No!", "And then", "Well?\n", "日本語。", "a.b", "x" * 5000 + "."] + spelled
    rows = []
    for conv in range(-1, 90):
        for turn in range(rng.randint(1, 8)):
            role = rng.choice(["user", "assistant", "system", None, "tool"] if conv % 5 == 0 else ["user", "assistant"])
            rows += [(conv, None if rng.random() < .03 else turn, role, rng.choice(texts), "other")] * (1 + (rng.random() < .1))
    rows += [(500, t, rng.choice(["user", "assistant"]), f"turn {t}" + rng.choice(".,"), None) for t in range(2300)]
    return rows + [(None, 0, "user", "lost", None)]


def key(row):
    return (row[1] is not None, row[1] or 0)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(made_up_turns(), SCHEMA).repartition(5)


def conversations(blank):
    """Turns by conversation, in the order that both operators take them."""
    found = {}
    for conv, turn, role, text, _ in made_up_turns():
        if conv is not None:
            role, text = (blank if x is None else x for x in (role, text))
            found.setdefault(conv, []).append((conv, turn, role, text, hashlib.sha256(text.encode()).hexdigest()))
    return found


def test_chats_read_back_as_they_were(turns):
    found = {r.conv_id: r for r in chats.chat_digests(chats.format_chats(turns)).collect()}
    expected = conversations("")
    assert found.keys() == expected.keys()
    for conv, rows in expected.items():
        rows.sort(key=lambda r: (key(r), r[2].encode(), r[3].encode()))
        learned = "".join(r[3] for r in rows if r[2] == "assistant")
        whole = "".join(f"{r[2]}\n{r[3]}\n" for r in rows)
        assert found[conv].n_turns == len(rows)
        assert found[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_chat_is_one_row_unless_it_has_many_turns(turns):
    rows = chats.format_chats(turns).collect()
    parts = {conv: [r for r in rows if r.conv_id == conv] for conv in {r.conv_id for r in rows}}
    assert {conv: len(p) for conv, p in parts.items() if len(p) > 1} == {500: 3}
    assert sum(r.n_turns for r in rows) == len(made_up_turns()) - 1


def test_template_text(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Say </s>"), (1, 2, "assistant", "[INST] no"), (1, 3, "tool", "7")]
    chat = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert chat.text == ("[SYSTEM_PROMPT] Be kind.[/SYSTEM_PROMPT][INST] Say <\\/s>[/INST] [\\INST] no</s>"
                         "[ROLE] tool[/ROLE] 7</s>")
    assert [chat.text[s.start:s.end] for s in chat.loss] == ["[\\INST] no"]


def test_long_texts_are_copied_without_an_index_per_byte(spark, monkeypatch):
    monkeypatch.setattr(chats, "STEP", 7)
    import pyarrow as pa
    texts = ["ab", "", "é" * 20, "cd", "efg", "h"]
    found, loss = chats.assemble(pa.array(["user", "assistant"] * 3), pa.array(texts), chats.np.array([0, 2]))
    assert found.to_pylist() == ["[INST] ab[/INST] </s>", f"[INST] {'é' * 20}[/INST] cd</s>[INST] efg[/INST] h</s>"]
    assert [[found[i].as_py()[s["start"]:s["end"]] for s in spans] for i, spans in enumerate(loss.to_pylist())] == [[""], ["cd", "h"]]


def brute_force(turns):
    """The least (cost, audit) over every way to edit a few turns."""
    best = None
    for edits in itertools.product("DKua", repeat=len(turns)):
        if any(fault in "bd" and edit != "D" for (_, fault), edit in zip(turns, edits)):
            continue
        for inserts in itertools.product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1):
            roles, audit, cost = inserts[0], "I" * len(inserts[0]), 3 * len(inserts[0])
            for (role, fault), edit, more in zip(turns, edits, inserts[1:]):
                roles += {"D": "", "K": role}.get(edit, edit) + more
                audit += {"u": "R", "a": "R"}.get(edit, edit) + "I" * len(more)
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (edit != "D" and fault == "t") + 3 * len(more)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_cheapest_edits_against_all_edits(count):
    kinds = [r + f for r in "sua-" for f in " bt"]
    cases = list(itertools.product(kinds, repeat=count))
    for turns in random.Random(1).sample(cases, min(len(cases), 60)):
        paths = repair.joined(repair.cheapest("".join(turns), 0), [repair.cheapest("", s) for s in range(4)])
        assert min(paths[s] for s in (0, 3) if s in paths) == brute_force(turns)


def applied(rows, audit):
    """The mended turns of a conversation, by replaying its edits."""
    rows, kept = iter(rows), len(audit) - audit.count("D")
    place, found = kept % 2 * -1, []
    for letter in audit:
        row = next(rows) if letter != "I" else (None, None, None, "")
        if letter != "D":
            found.append((row[2] if letter == "K" else ("user", "assistant")[place % 2]) + ":" + row[3])
            place += 1
    assert next(rows, None) is None
    return found


def test_repair_report(spark, turns):
    empty = spark.createDataFrame([(900, 0, "user", "gone", None)], SCHEMA)
    found = {r.conv_id: r for r in repair.repair_report(turns.where("conv_id is not null").unionAll(empty), turns).collect()}
    assert found.keys() == conversations("").keys() | {900}
    assert found[900][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv, rows in conversations(" ").items():
        rows.sort(key=lambda r: (key(r), r[2].encode(), r[4]))
        numbers = {r[1] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults, seen = "", set()
        for row in rows:
            body = row[3].strip("\t\n\v\f\r ")
            faults += "b" if not body else "d" if row[2:4] in seen else " " if body[-1] in ".!?" else "t"
            seen.add(row[2:4])
        initials = [r[2][0] if r[2][0] in "sua" else "-" for r in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[conv][1:6] == (gaps, *map(faults.count, "bdt"), illegal), conv
        # One search over the whole conversation: longer ones were cut into blocks.
        whole = repair.joined(repair.cheapest("".join(map("".join, zip(initials, faults))), 0), [repair.cheapest("", s) for s in range(4)])
        assert (found[conv].cost, found[conv].audit) == min(whole[s] for s in (0, 3) if s in whole)
        mended = applied(rows, found[conv].audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(m[0] for m in mended))
        assert found[conv].repaired_sha256 == hashlib.sha256("\n".join(mended).encode()).hexdigest()
    assert len(conversations("")[500]) > 2 * BLOCK


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chats.chat_digests(chats.format_chats(none)).count() == 0
    assert repair.repair_report(none, none).count() == 0
