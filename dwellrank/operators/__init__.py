"""DataFrame transformations from raw views to dwell shares, rankings and reports.

A *user* is a device. Many transformations take ``by``, the columns that split the input into
independent groups, so that multiple dates or configurations are processed in a single pass.
"""
