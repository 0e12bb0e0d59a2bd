-- uses: catalog_desc_fix
SELECT objid,
       catalog_desc.replace(E'\t', '⟦TAB⟧').replace(E'\n', '⟦LF⟧').replace(E'\r', '⟦CR⟧')
           AS ctrl_marked,
       catalog_desc.regexp_replace('[\t\n\r]', ' ', 'g')
                   .regexp_replace('[\x{A0}\x{2007}\x{202F}]', '⟦NBSP⟧', 'g')
                   .regexp_replace('[\x{200B}-\x{200D}\x{FEFF}]', '⟦ZW⟧', 'g')
                   .regexp_replace('^[ \v\f]+', '⟦TRIM⟧')
                   .regexp_replace('[ \v\f]+$', '⟦TRIM⟧') AS marked
FROM catalog_desc_fix
