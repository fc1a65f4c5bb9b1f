import os

from packetflow.llm.decontamination import benchmark_leaks, find_leaks


def test_items_are_found_whole_reworded_and_nowhere_else(spark, documents, prose):
    items = [prose(30, 1000 + i) for i in range(5)]
    words = items[1].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 6) + " so"
    docs = [(i, prose(150, i)) for i in range(60)]
    docs += [(100, f"{prose(90, 7)} {items[0].upper()}, {prose(60, 8)}"), (101, f"{prose(40, 9)}\n{reworded}"), (101, items[2]), (None, items[3])]
    docs += [(102, None), (103, ""), (104, "word"), (105, prose(60_000, 3) + " " + items[4]), (106, " ".join(reversed(words)))]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(docs), benchmark).collect()}
    assert found == {(100, 0), (101, 1), (101, 2), (None, 3), (105, 4)}
    assert find_leaks(documents([]), benchmark).count() == 0
    assert find_leaks(documents(docs[:3]), benchmark.limit(0)).count() == 0


def test_long_items_are_found(spark, documents, prose):
    items = [prose(n, n) for n in (300, 2000)]
    docs = [(i, prose(150, i)) for i in range(60)]
    docs += [(100 + i, f"{prose(93, 7)} {text} {prose(60, 8)}") for i, text in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(docs), benchmark).collect()}
    assert found == {(100, 0), (101, 1)}


def test_reworded_items_without_their_rarest_words_are_found(spark, documents, prose):
    docs = [(i, prose(400, i)) for i in range(60)]
    swap = lambda text, every: " ".join(w if i % every else f"unseen{i}" for i, w in enumerate(text.split()))
    part = lambda doc, start, n: " ".join(docs[doc][1].split()[start:start + n])
    items = [swap(part(3, 101, 30), 6), swap(part(4, 5, 300), 3), swap(part(5, 377, 23), 4), swap(part(6, 50, 30), 2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(docs), benchmark).collect()}
    assert found == {(3, 0), (4, 1), (5, 2)}


def test_short_items_and_scripts_without_spaces(spark, documents, prose):
    items = ["Who wrote Hamlet?", "水的沸点是多少", "日本の首都はどこにありますか。教えてください"]
    docs = [(i, prose(150, i)) for i in range(60)]
    docs += [(100, f"{prose(70, 1)} who wrote Hamlet {prose(9, 2)}"), (101, "Hamlet, who wrote letters"), (102, "请问水的沸点是多少度"), (103, "水的沸点不是多少")]
    docs += [(104, "さて、日本国の首都はどこにあるか。教えてください"), (105, "who wrote"), (106, "Hamlet")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(docs), benchmark).collect()}
    assert found == {(100, 0), (102, 1), (104, 2)}


def test_stored_documents_with_verbatim_items(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()
    whole = {(d.doc_id, b.item_id) for d in read("documents") for b in read("benchmark") if d.text and b.text in d.text}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, folder).collect()}
    assert whole and whole <= found and len(found) <= 1.2 * len(whole)
