import os
import random

import numpy as np

from rushhour.streaming.episodes import Instants, congestion_episodes, find_jams, merge_instants, start_congestion_episodes
from rushhour.streaming.sources import snapshot_stream

HEADER = "id,predominant_color,exponential_color_weighting,linear_color_weighting,diffuse_logic_traffic\n"


def test_jams_equal_a_walk_over_the_instants():
    draw = random.Random(6)
    for _ in range(300):
        lines = [(draw.randint(0, 12), draw.randint(0, 1), draw.choice([None, 0.1, 0.5, 0.9])) for _ in range(draw.randint(1, 30))]
        rows = Instants(*map(np.array, zip(*[(s, 1, red, np.nan if v is None else v) for s, red, v in lines])))
        jams, open_jam, last = [], None, None
        for second in sorted({s for s, *_ in lines}):
            at = [(red, v) for s, red, v in lines if s == second]
            if 2 * sum(red for red, _ in at) <= len(at):
                open_jam = None
            elif open_jam is None or second - last > 2:
                open_jam = [second]
                jams.append((open_jam, []))
            else:
                open_jam.append(second)
            if open_jam:
                jams[-1][1].extend((-v, second) for _, v in at if v is not None)
            last = second
        got = [(j["first"], j["last"], j["n_instants"], j["peak"], j["peak_second"]) for j in find_jams(merge_instants(rows), 2)]
        expected = [(t[0], t[-1], len(t), *((-min(v)[0], min(v)[1]) if v else (None, None))) for t, v in jams]
        assert got == expected


def _land(root, stamp, lines, landed):
    path = f"{root}/s_{stamp}.csv"
    os.makedirs(root, exist_ok=True)
    with open(path, "w") as file:
        file.write(HEADER + "".join(f"{i},{color},0,{value},B\n" for i, color, value in lines))
    os.utime(path, (landed, landed))


def test_late_files_join_split_and_extend_jams(spark, scratch):
    landing = f"{scratch}/landing"

    def run():
        start_congestion_episodes(snapshot_stream(spark, landing), f"{scratch}/jams", f"{scratch}/state").awaitTermination()
        rows = congestion_episodes(spark, f"{scratch}/jams").collect()
        return {(r.id, str(r.start_ts)[5:16], str(r.end_ts)[5:16], r.n_instants, r.peak_value, r.peak_ts and str(r.peak_ts)[5:16]) for r in rows}

    # A period of state begins on 2024-06-06.
    _land(landing, "20240605230000", [(1, "red", 0.5), (2, " RED_wine", "x"), ("n/a", "red", 1)], 1_000)
    _land(landing, "20240606003000", [(1, "red", 0.7), (1, "red", 0.2), (2, "green", 0.1)], 1_001)
    _land(landing, "20240606040000", [(1, "red", 0.7), (2, "red", 0.3)], 1_002)
    assert run() == {
        (1, "06-05 23:00", "06-06 00:30", 2, 0.7, "06-06 00:30"), (1, "06-06 04:00", "06-06 04:00", 1, 0.7, "06-06 04:00"),
        (2, "06-05 23:00", "06-05 23:00", 1, None, None), (2, "06-06 04:00", "06-06 04:00", 1, 0.3, "06-06 04:00"),
    }
    _land(landing, "20240606022000", [(1, "red", 0.1)], 2_000)  # joins two jams
    _land(landing, "20240605233000", [(2, "red", 0.4)], 2_001)  # extends one
    assert run() == {
        (1, "06-05 23:00", "06-06 04:00", 4, 0.7, "06-06 00:30"),
        (2, "06-05 23:00", "06-05 23:30", 2, 0.4, "06-05 23:30"), (2, "06-06 04:00", "06-06 04:00", 1, 0.3, "06-06 04:00"),
    }
    _land(landing, "20240606000000", [(1, "green", 0.0)], 3_000)  # splits one
    assert {r for r in run() if r[0] == 1} == {(1, "06-05 23:00", "06-05 23:00", 1, 0.5, "06-05 23:00"), (1, "06-06 00:30", "06-06 04:00", 3, 0.7, "06-06 00:30")}
