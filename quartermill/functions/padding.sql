-- The characters that trimming removes: space, tab, line breaks and the no-break space.
(' ' || chr(9) || chr(10) || chr(13) || chr(160))
