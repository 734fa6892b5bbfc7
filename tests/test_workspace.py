import threading

from ticketlens import workspace as W


def test_dataset_dir_is_stable_and_per_source(spark):
    a = W.dataset_dir(spark, "/data/sf1/", ["a", "b"])
    assert a == W.dataset_dir(spark, "/data/sf1", ["b", "a"])
    assert a != W.dataset_dir(spark, "/data/sf2", ["a", "b"])
    assert a != W.dataset_dir(spark, "/data/sf1", ["a"])
    assert a.startswith(W.work_dir(spark))


def test_fresh_dirs_are_unique(spark):
    assert W.fresh_dir(spark, "x") != W.fresh_dir(spark, "x")


def test_build_lock_is_per_path_and_reentrant():
    assert W.build_lock("/a") is W.build_lock("/a")
    assert W.build_lock("/a") is not W.build_lock("/b")
    lock = W.build_lock("/c")
    with lock:
        with lock:
            pass
    seen = []

    def work(i):
        with W.build_lock("/d"):
            seen.append(i)

    threads = [threading.Thread(target=work, args=(i,)) for i in range(8)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert sorted(seen) == list(range(8))


def test_path_checks(spark, sf0001):
    assert W.path_exists(spark, f"{sf0001}/documents.parquet")
    assert not W.path_exists(spark, f"{sf0001}/no-such-table.parquet")
