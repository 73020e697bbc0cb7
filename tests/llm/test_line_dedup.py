"""Removal of repeated lines against a plain scan."""

from __future__ import annotations

import random

from mercato.llm import line_dedup


def plain(rows):
    seen, result = {}, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        at, kept, removed = 0, [], []
        for line in text.split("\n"):
            key = " ".join(line.lower().split())
            if key and key in seen:
                removed.append((at, at + len(line), seen[key]))
            else:
                kept.append(line)
                seen.setdefault(key, i)
            at += len(line) + 1
        result.append((i, removed, "\n".join(kept)))
    return result


def test_equals_plain_scan(corpus, prose):
    pick = random.Random(1)
    rows = [(i, "\n".join([pick.choice([prose(8, pick.randrange(30)), "Short one", f"  W{i}  é " + prose(9, i), ""]) for _ in range(12)]))
            for i in range(50)]
    found = sorted(line_dedup.remove_repeated_lines(corpus(rows)).collect(), key=lambda r: r.doc_id)
    for row, (i, removed, text) in zip(found, plain(rows), strict=True):
        assert (row.doc_id, [tuple(x) for x in row.removed or []]) == (i, removed)
        assert row.text.rstrip("\n") == text.rstrip("\n")


def test_odd_rows(corpus, prose):
    line = prose(9, 1)
    docs = corpus([(None, line), (1, None), (2, ""), (3, line), (4, line.upper() + "\nrest"), (4, line.upper() + "\nrest")], removed="clash")
    rows = sorted(((str(r.doc_id), r.text) for r in line_dedup.remove_repeated_lines(docs).collect()), key=str)
    assert rows == [("1", None), ("2", ""), ("3", ""), ("4", "rest"), ("4", "rest"), ("None", line)]
    assert line_dedup.remove_repeated_lines(corpus([])).count() == 0


def test_short_lines_and_text_without_spaces(corpus):
    chinese = "这一行文字没有空格但是很长所以算作一个词"  # made up for the test
    docs = corpus([f"{chinese}\nAll rights reserved.\n\none", f"two\n\nall  rights reserved.\n{chinese}", "ONE\nthree"])
    rows = sorted(line_dedup.remove_repeated_lines(docs).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == [f"{chinese}\nAll rights reserved.\n\none", "two\n\n", "three"]


def test_passages_across_and_within_lines(corpus, prose):
    passage, short = prose(60, 1), prose(45, 2)
    broken = passage.replace(" ", "\n", 20)  # the same words, other lines
    chinese = "".join(chr(0x4E00 + i) for i in range(70))  # made up for the test
    texts = [f"{prose(30, 3)} {passage} {short}", f"É {prose(9, 4)} {passage.upper()} end", f"Yes.\n{broken}\nlast", f"Yes.\n{short}",
             f"一{chinese}", f"二 {chinese} é"]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(corpus(texts), fewest_words=50, passage=50).collect()}
    assert [found[i].text for i in range(6)] == [texts[0], f"É {prose(9, 4)}  end", "Yes.\n\nlast", texts[3], texts[4], "二  é"]
    for i, first in ((1, 0), (2, 0), (5, 4)):
        [(start, end, origin)] = found[i].removed
        assert (texts[i][:start] + texts[i][end:], origin) == (found[i].text, first)
    assert not any(found[i].removed for i in (0, 3, 4))


def test_passages_equal_plain_scan(corpus, prose):
    pick, length = random.Random(5), 40
    pool = [prose(90, i) for i in range(6)]
    texts = []
    for i in range(60):
        parts = [prose(pick.randrange(30), 100 + i)]
        for _ in range(pick.randrange(4)):
            words = pick.choice(pool).split()
            at = pick.randrange(50)
            parts += [" ".join(words[at : at + pick.randrange(20, 90)]), prose(pick.randrange(5), pick.randrange(10**6))]
        texts.append(" ".join(p for p in parts if p))
    seen, left = set(), []
    for text in texts:
        words = text.split()
        gone = set()
        for at in range(len(words) - length + 1):
            run = tuple(words[at : at + length])
            gone |= set(range(at, at + length)) if run in seen else set()
            seen.add(run)
        left.append([w for i, w in enumerate(words) if i not in gone])
    found = line_dedup.remove_repeated_lines(corpus(texts), fewest_words=10**6, passage=length).orderBy("doc_id").collect()
    assert [r.text.split() for r in found] == left
