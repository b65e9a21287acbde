-- The label of the enclosing row's volume.
SELECT CASE WHEN volume >= 1e9 THEN format('${:.2f}B', volume / 1e9)
            WHEN volume >= 1e6 THEN format('${:.2f}M', volume / 1e6)
            WHEN volume >= 1e3 THEN format('${:.2f}K', volume / 1e3)
            ELSE format('${:.2f}', volume) END
