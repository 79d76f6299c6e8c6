import random

from tests.llm.rows import DOCS, odd_documents, prose
from wordtide.llm.decontaminate import drop_contaminated, edit_distance_within, find_leaks


def distance_within(item, window):
    row = [0] * (len(window) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(window, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_distance_equals_dynamic_programming():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 80)))
        window = "".join(rng.choices("abc ", k=rng.randint(0, 90)))
        assert edit_distance_within(item, window, 80) == distance_within(item, window)


def test_edited_passages_are_found_and_others_left(spark):
    items = [(i, prose(50 + i, 40)) for i in range(5)]
    leak = list(items[2][1])
    for at in (20, 90, 150):
        leak[at] = "#"
    docs = [(1, f"{prose(1)} {items[0][1]} {prose(2)}"), (2, f"{prose(3)}\n{''.join(leak).upper()}"), (3, prose(4, 500)),
            (4, items[1][1][:len(items[1][1]) // 2])]
    listed = spark.createDataFrame([*items, (8, None), (9, "too short"), (None, "a b c d e f")], "item_id int, text string")
    docs = spark.createDataFrame(docs, DOCS)
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in find_leaks(docs, listed).collect()}
    assert found == {1: [(0, 0)], 2: [(2, 3)], 3: [], 4: []}
    # The same result when the items don't fit one automaton.
    split = {r.doc_id: sorted(tuple(x) for x in r.leaks) for r in find_leaks(docs, listed, max_items=2).collect()}
    assert split == found


def test_items_without_spaces_are_searched(spark):
    items = [(1, "下列哪一种气体在地球大气中所占的比例最高"), (2, "ประเทศใดมีประชากรมากที่สุดในทวีปแอฟริกา"), (3, "日本の首都"), (4, "in the end")]
    docs = [(i, f"{prose(i)} {text} {prose(9)}") for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {1: [1], 2: [2], 3: [], 4: []}


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    items = spark.createDataFrame([(1, prose(1)[:200])], "item_id long, text string")
    assert drop_contaminated(docs, items).count() == len(odd_documents()) - 2
    assert drop_contaminated(docs, items.limit(0)).count() == len(odd_documents())
    assert find_leaks(docs.limit(0), items).count() == 0
