"""Repair of one conversation in plain Python: the definition that the block tables are tested against."""

from functools import lru_cache

BLANK = " \t\n\v\f\r"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_repair(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) of (turn, role, text) rows."""
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.strip(BLANK)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    numbers = {turn for turn, *_ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]

    @lru_cache(maxsize=None)
    def best(i, state, inserts=2):
        """Least (cost, audit, edits) from turn ``i`` on."""
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        if inserts:
            to = "a" if state == "u" else "u"
            cost, audit, edits = best(i, to, inserts - 1)
            found.append((3 + cost, "I" + audit, ((to, ""), *edits)))
        if i < len(rows):
            cost, audit, edits = best(i + 1, state)
            found.append((4 + cost, "D" + audit, edits))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 if faults[i] == "truncated" else 0
                to = "a" if state == "u" else "u"
                cost, audit, edits = best(i + 1, to)
                found.append((3 + more + cost, "R" + audit, ((to, rows[i][2]), *edits)))
                if initials[i] in AFTER[state]:
                    cost, audit, edits = best(i + 1, AFTER[state][initials[i]])
                    found.append((more + cost, "K" + audit, (rows[i][1:], *edits)))
        return min(found, default=(1 << 40, "", ()), key=lambda f: f[:2])

    for i in range(len(rows), -1, -1):
        for state in AFTER:
            best(i, state)
    cost, audit, edits = best(0, "")
    turns = [({"u": "user", "a": "assistant"}.get(role, role), text) for role, text in edits]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, turns
