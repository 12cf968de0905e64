import os

from tokenledger.llm.corpus import tidy


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_task_leaves_no_freed_memory_behind():
    left = []

    def run(batches):
        held = [bytes(2000) for _ in range(100_000)]
        left.append(bytes(2000))  # lies behind the rest, so that the heap can't just shrink
        yield from batches
        del held

    before = resident_mb()
    assert list(tidy(run)(iter(["batch"]))) == ["batch"]
    assert resident_mb() - before < 50
