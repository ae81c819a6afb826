"""Python workers give back the memory of the texts they have seen."""

import pyarrow as pa

from shoptrail.llm.memory import released


def _resident_mb():
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("VmRSS:")) / 1024


def _copies(batches):
    """Holds many small copies of each batch for a while, as text operators do."""
    for batch in batches:
        held = [pa.concat_arrays([batch.column(0), batch.column(0)]) for _ in range(3000)]
        yield pa.record_batch([held[-1]], ["text"])


def test_a_step_leaves_no_unused_memory_behind():
    batch = pa.record_batch([pa.array(["made-up text "] * 4000)], ["text"])
    list(released(_copies)(iter([batch])))
    before = _resident_mb()
    list(released(_copies)(iter([batch] * 2)))
    assert _resident_mb() - before < 50
    list(_copies(iter([batch])))
    assert _resident_mb() - before > 100  # what stays without it
    pa.default_memory_pool().release_unused()
