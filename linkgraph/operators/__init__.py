"""Graph operators on DataFrames of bigint node ids."""
