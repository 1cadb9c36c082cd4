"""Column expressions shared by the jobs; all built-in Spark functions."""

from quayside.functions.exprs import *
