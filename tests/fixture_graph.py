"""A seven-user graph and its profiles, small enough to trace every result by hand.

Users 10 and 11 list each other but share nobody; users 3 and 9 share friends but
are not adjacent; user 12 lists nobody. Ages in 2018 are 28, 38, 18, 18, 100, 68
and 48. All names and addresses are made up for the tests.
"""

from __future__ import annotations

ADJACENCY = [
    "1\t2,3,9,10",
    "2\t1,3,9",
    "3\t1,2",
    "9\t1,2,10",
    "10\t1,9,11",
    "11\t10",
    "12\t",
]

PROFILES = [
    "1,Ada,Stone,1 Elm St,Dayton,Ohio,x,x,x,1/2/1990",
    "2,Bo,Reed,2 Oak St,Austin,Texas,x,x,x,3/4/1980",
    "3,Cy,Lane,3 Ash St,Provo,Utah,x,x,x,5/6/2000",
    "9,Di,Moss,9 Fir St,Salem,Oregon,x,x,x,12/31/2000",
    "10,Ed,Park,10 Yew St,Reno,Nevada,x,x,x,7/8/1918",
    "11,Flo,Webb,11 Bay St,Ames,Iowa,x,x,x,9/10/1950",
    "12,Gus,Hale,12 Gum St,Boise,Idaho,x,x,x,11/12/1970",
]


def lines_df(spark, lines, file="part-0"):
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def replace_line(lines, prefix, new):
    return [new if line.startswith(prefix) else line for line in lines]
