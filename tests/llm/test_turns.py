"""Conversation repair, compared with a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from commentlens.llm import turns


def cheapest(rows):
    """The first audit of least cost, found by trying every sequence of edits in order of cost."""
    seen, queue, count = set(), [(0, "", 0, "", ())], 0
    for role, text in rows:
        seen.add((role, text))
    faults, met = [], set()
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in met else "truncated" if visible[-1] not in ".!?" else "")
        met.add((role, text))
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        options = [("I", r, 3, r, "", 0) for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            options.append(("D", None, 4, None, None, 1))
            if faults[at] not in ("blank", "duplicate"):
                cut = 3 * (faults[at] == "truncated")
                options.append(("K", role, cut, role, text, 1))
                options += [("R", r, 3 + cut, r, text, 1) for r in ("user", "assistant")]
        for letter, new, price, role, text, used in options:
            after = roles + ((new or "?")[0] if new is not None else "")
            if re.fullmatch("(s?(ua)*u?)", after):
                line = () if new is None else (f"{role}:{text}",)
                heapq.heappush(queue, (cost + price, audit + letter, at + used, after, out + line))


def run(rows, block):
    conversation = turns.Conversation()
    met, full = set(), []
    for k, (role, text) in enumerate(rows):
        full.append((k, role, text, (role, text) in met))
        met.add((role, text))
    for k in range(0, len(full), block):
        conversation.add(full[k:k + block])
    return conversation.result()


def test_repairs_are_the_cheapest_in_any_blocks():
    draw = random.Random(5)
    for _ in range(250):
        rows = [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]),
                 draw.choice(["Yes.", "No!", "Why?", "Well. ", "cut off", "", " \n", f"Text {draw.random()}."]))
                for _ in range(draw.randint(0, 6))]
        expected = cheapest(rows)
        for block in (1, 2, 3, 32):
            assert run(rows, block)[5:] == expected, (rows, block)


def test_long_conversations_do_not_depend_on_blocks():
    draw = random.Random(7)
    rows = [("user" if (k % 2 == 0) != (draw.random() < 0.1) else "assistant", draw.choice(["cut", "", f"{k}.", f"{k}."]))
            for k in range(300)]
    assert run(rows, 5) == run(rows, 32) == run(rows, 64)


def test_repair_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 3, "user", "Hi."), (2, 4, "assistant", "cut"), (2, None, "assistant", ""),
        (3, None, None, None), (None, 5, "user", "Anyone?"),
        *[(4, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(200) if k != 7],
        *[(5, 1, "user", "Again.")] * 3,
    ]
    df = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "conv_id long, turn long, role string, text string, key string, n double")
    listed = spark.createDataFrame([(1,), (6,), (6,), (None,)], "conv_id long")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi.", "assistant:Hello.")),
        2: (2, 1, 1, 1, 1, 11, "DKDK", digest("user:Hi.", "assistant:cut")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (1, 0, 0, 0, 1, 3, "K" * 7 + "I" + "K" * 192,
            digest(*[f"{'user' if k % 2 == 0 else 'assistant'}:{'' if k == 7 else f'Turn {k}.'}" for k in range(200)])),
        5: (0, 0, 2, 0, 2, 11, "DD", digest("user:Again.", "assistant:")),
        6: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Anyone?", "assistant:")),
    }
    expected[5] = (0, 0, 2, 0, 2, 11, "KDDI", digest("user:Again.", "assistant:"))
    for block in (2, 32):
        found = {r[0]: tuple(r)[1:] for r in turns.repair_conversations(df, listed, block=block).collect()}
        assert found == expected


def test_no_conversations(spark):
    assert turns.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
