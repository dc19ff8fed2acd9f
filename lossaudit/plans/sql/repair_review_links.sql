select source_file, row_no,
  case when not (coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') then ticket_link
       else nullif(regexp_extract(ticket_link_formula, '(?i)=HYPERLINK\(\s*"([^"]*)"', 1), '') end as link,
  (coalesce(regexp_replace(ticket_link, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') = '') and nullif(regexp_extract(ticket_link_formula, '(?i)=HYPERLINK\(\s*"([^"]*)"', 1), '') is not null as repaired
from review_exports
