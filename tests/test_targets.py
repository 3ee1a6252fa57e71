"""Target lists, one rule at a time."""

import pytest

from hopframe.operators import targets

V4, V6 = "198.51.100.7", "2001:db8:5::9"

# Accepted items, alone: the text and the (agent, address) it names.
ACCEPTED = {
    f"lima:{V4}": ("lima", V4),
    f"\tlima :  {V4} ": ("lima", V4),
    f"lima:[{V6}]": ("lima", V6),
    f"lima:::[{V6}]": ("lima", V6),
    f"lima:[{V6}] ignored": ("lima", V6),
    f"lima [{V4}]": ("lima ", V4),
    f"LIMA:{V4}": ("LIMA", V4),
}
# Rejected items and the error of the whole request.
REJECTED = {
    "": "empty_item",
    "lima": "bad_format",
    f"lima:{V6}": "bad_format",
    f"lima:[{V6}": "unclosed_bracket",
    f":{V4}": "empty_name",
    f":[{V6}]": "empty_name",
    "lima:": "empty_address",
    "lima:[]": "empty_address",
    "lima:198.51.100.256": "invalid_address",
    f"lima:[{V6} ]": "invalid_address",
}


@pytest.fixture(scope="module")
def expand(spark):
    def run(lists):
        rows = [(i, f"run-{i}", text, "probes.csv", None) for i, text in enumerate(lists)]
        out = targets.expand_targets(spark.createDataFrame(
            rows, "request_id bigint, measurement_id string, agents string, probe_file string, "
                  "submitted_at timestamp")).collect()
        assert all(r.measurement_id == f"run-{r.request_id}" for r in out)
        return [sorted(((r.position, r.agent_id, r.src_ip, r.error) for r in out
                        if r.request_id == i), key=str) for i in range(len(lists))]
    return run


def test_accepted_items(expand):
    for got, want in zip(expand(ACCEPTED), ACCEPTED.values()):
        assert got == [(0, *want, None)]


def test_a_bad_item_rejects_the_whole_request(expand):
    for got, error in zip(expand([f"quito:{V4},{item},oslo:{V4}" for item in REJECTED]),
                          REJECTED.values()):
        assert got == [(None, None, None, error)]


def test_the_first_bad_item_names_the_error(expand):
    assert expand([f"quito,lima:[{V6}", f"lima:[{V6},quito"]) == [
        [(None, None, None, "bad_format")], [(None, None, None, "unclosed_bracket")]]


def test_order_and_repeats_stay(expand):
    names = ["oslo", "lima", "oslo"]
    assert expand([",".join(f"{n}:{V4}" for n in names), " \n "]) == [
        [(i, n, V4, None) for i, n in enumerate(names)], [(None, None, None, "no_agents")]]
