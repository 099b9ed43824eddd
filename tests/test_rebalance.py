"""Transfer rounds checked against a plain simulation of the same rule on
small positions made up for the test."""

from __future__ import annotations

import random

from shelfwise.plans import rebalance
from tests.tables import retail

STORES = [{"store_id": f"ST{i:03d}", "store_name": f"S{i}", "region": "R1",
           "store_size_category": "Standard"} for i in range(1, 7)]
PRICES = {"P1": 12.5, "P2": 3.99, "P3": 40.0, "P4": 7.25}


def _simulate(pos: dict, excess: int) -> list[tuple]:
    """Rounds of i-th donor to i-th receiver per product, until none pairs."""
    out, k = [], 0
    while True:
        moves = []
        for p in sorted({p for _, p in pos}):
            rows = [(s, q, rl, ms) for (s, pp), (q, rl, ms) in pos.items() if pp == p]
            give = sorted(((q - rl * excess, s) for s, q, rl, _ in rows if q > rl * excess),
                          key=lambda x: (-x[0], x[1]))
            take = sorted(((q < ms, rl - q, s) for s, q, rl, ms in rows if q < rl),
                          key=lambda x: (not x[0], -x[1], x[2]))
            moves += [(p, g[1], t[2], min(g[0], t[1])) for g, t in zip(give, take)]
        if not moves:
            return out
        k += 1
        for p, a, b, u in moves:
            q, rl, ms = pos[(a, p)]
            pos[(a, p)] = (q - u, rl, ms)
            q, rl, ms = pos[(b, p)]
            pos[(b, p)] = (q + u, rl, ms)
        value = round(sum(round(PRICES[p] * 100) * u for p, _, _, u in moves) / 100, 2)
        short = sum(1 for q, rl, _ in pos.values() if q < rl)
        out.append((k, len(moves), sum(u for *_, u in moves), value, short))


def test_rounds_match_a_plain_simulation(spark):
    rng = random.Random(11)
    inventory, pos = [], {}
    for p in PRICES:
        for st in STORES:
            if rng.random() < 0.2:
                continue  # not every store stocks every product
            q, rl = rng.choice([0, 1, 3, 8, 15, 40, 90, 200]), rng.choice([2, 5, 10])
            ms = rl // 2
            inventory.append({"inventory_id": f"I{len(inventory)}", "store_id": st["store_id"],
                              "product_id": p, "quantity": q, "reorder_level": rl,
                              "min_stock_level": ms})
            pos[(st["store_id"], p)] = (q, rl, ms)
    # Odd rows: a copy of an inventory row, counted once.
    inventory.append(dict(inventory[0]))
    products = [{"product_id": p, "product_name": p, "category_id": "CAT01", "unit_price": v}
                for p, v in PRICES.items()]
    r = retail(spark, stores=STORES, products=products, store_inventory=inventory)
    got = [tuple(x) for x in rebalance.stock_rebalance_rounds(r).collect()]
    want = _simulate(pos, excess=3)
    assert len(want) > 2
    assert got == want
