"""Business reports, each computed from staged rows, sales or dimensions.

Labels are compared exactly as they appear in the source, and nulls form their own group. Orders of every status are
included.
"""
