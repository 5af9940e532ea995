"""Report functions that transform the shop's tables into a DataFrame without writing output.

A sale is a completed purchase. Days, weeks and months are UTC. Unless a report says otherwise, rows are not
deduplicated, so replayed records are counted, and a null or empty grouping key forms its own group.
"""
