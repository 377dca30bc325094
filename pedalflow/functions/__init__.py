"""Column expressions: the per-value cleaning and arithmetic rules.

Every function here takes and returns a Spark ``Column`` so that the rules
run inside whole-stage code generation, with no Python in the data path.
"""
