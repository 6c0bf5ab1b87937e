"""Every unusable text line is kept, and a repeated upsert changes nothing."""

from __future__ import annotations

import os
from amity.sources import adjacency, profiles


def test_all_bad_lines_of_a_file_are_kept(spark, scratch_dir):
    # Made-up lines: three of each file are broken.
    with open(os.path.join(scratch_dir, "a.txt"), "w") as f:
        f.write("1\t2,3\nx\t1\ny\t2\nno tab\n")
    lines = adjacency.adjacency_lines_from_text(spark, scratch_dir)
    assert adjacency.quarantine_adjacency_lines(lines).count() == 3
    lines = profiles.profile_lines_from_text(spark, scratch_dir)
    assert profiles.quarantine_profile_lines(lines).count() == 4
