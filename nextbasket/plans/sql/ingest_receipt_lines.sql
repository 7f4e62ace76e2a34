-- The clean purchase table of the receipt feed.
__PURCHASES__
