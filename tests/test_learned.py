"""Learned models on made-up recordings whose clusters and outliers are known."""

import os

from pulsefold.plans import analytics
from tests.fixtures import grouped_rows, header, write_folder

DAY = 86400


def test_planted_outliers_and_day_profiles_are_found(spark, scratch):
    # Four calm and four active days, one watch each; the first has one minute far off its usual rate.
    headers, samples = [], []
    for i in range(8):
        start, active = 3600 + i * DAY, i % 2
        rates = [(start + 60 * m, (130.0 if active else 60.0) + m % 3) for m in range(60)]
        if i == 0:
            rates[30] = (start + 1800, 190.0)
        headers.append(header(i, f"a/{i}.h5", text=f"P{i}"))
        steps = [start + s for s in range(0, 3600, 10)] if active else []
        samples += grouped_rows(i, (start, start + 3540), rates, steps)
    folder = write_folder(spark, os.path.join(scratch, "in"), headers, samples)
    flagged = [(r.pwid, r.heart_rate) for r in analytics.heart_rate_outlier_model(spark, folder).collect() if r.is_outlier]
    assert flagged == [("P0", 190)]
    cluster = {}
    for r in analytics.activity_profile_clusters(spark, folder, k=2).collect():
        cluster.setdefault(int(r.pwid[1:]) % 2, set()).add(r.cluster)
    assert len(cluster[0]) == len(cluster[1]) == 1 and cluster[0] != cluster[1]
